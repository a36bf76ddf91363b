"""Sample distinct segmentations of texts into SentencePiece pieces, and decode them.

A text's lattice holds every way to cut it into pieces of a vocabulary.  Gumbel
noise perturbs the cuts' log probabilities; best-first search over prefixes then
pops whole segmentations in the order of their noisy scores, which draws them
without replacement.  The search needs no wrong turns: each prefix carries the
exact probability of all its endings, so only the place where the next
segmentation leaves an earlier one has to be found.  Noise comes from the row's
key and the place in the text, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from eventide.llm.arrow_text import WordFinder, map_text, mix, slices

SPACE = 0x2581
# A space mark that the text itself holds; no piece has it, so it is spelled in bytes.
LITERAL_SPACE = 0x110000
SAMPLES = 2
# Exponent of the pieces' probabilities: lower ones spread the samples wider.
SHARPNESS = 0.5
UNKNOWN = -1
SLICE = 1 << 19
# Slots of a table that rules out most strings that are no piece.
SLOTS = 1 << 20


@dataclass
class Vocabulary:
    """Pieces by length and hash, with log weights; byte pieces; each piece's text in UTF-8."""

    hashes: list[np.ndarray]
    ids: list[np.ndarray]
    likely: np.ndarray
    weights: np.ndarray
    first_byte: int
    text: np.ndarray
    text_start: np.ndarray

    @classmethod
    def load(cls, model_file: str, sharpness: float = SHARPNESS) -> Vocabulary:
        """Read a SentencePiece model with byte pieces.

        Merge-based models rank their pieces instead of giving probabilities;
        a piece's probability then falls with its rank, as word frequencies do.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(pieces))]
        scores = np.array([model.get_score(i) for i in range(len(pieces))])
        usable = np.flatnonzero(~np.array(special))
        ranked = np.all(scores[usable] == np.round(scores[usable]))
        weights = np.full(len(pieces) + 1, 0.0)
        weights[usable] = -np.log(2 - scores[usable]) if ranked else scores[usable]
        weights[UNKNOWN] = weights[usable].min() - 5
        finder = WordFinder(np.zeros(256, bool), fold=False)
        longest = max(len(pieces[i]) for i in usable)
        hashes, ids = [], []
        for n in range(1, longest + 1):
            mine = np.array([i for i in usable if len(pieces[i]) == n], np.int32)
            points = np.frombuffer("".join(pieces[i] for i in mine).encode("utf-32-le"), np.uint32)
            start = np.arange(len(mine)) * n
            found = finder.ranges(mix(points.astype(np.uint64)), start, start + n)
            order = np.argsort(found)
            hashes.append(found[order])
            ids.append(mine[order])
        likely = np.zeros(SLOTS, bool)
        likely[np.concatenate(hashes) & np.uint64(SLOTS - 1)] = True
        first_byte = next(i for i in range(len(pieces)) if model.is_byte(i))
        texts = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([i - first_byte]) if model.is_byte(i)
                 else pieces[i].replace(chr(SPACE), " ").encode() for i in range(len(pieces))]
        return cls(hashes, ids, likely, weights * sharpness, first_byte, np.frombuffer(b"".join(texts), np.uint8),
                   np.cumsum([0, *map(len, texts)]))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 of lists of ids that end at ``ends``, each without its leading space, and where each text ends."""
        size = self.text_start[ids + 1] - self.text_start[ids]
        upto = np.concatenate([[0], np.cumsum(size)])
        out = self.text[np.repeat(self.text_start[ids] - upto[:-1], size) + np.arange(upto[-1])]
        starts = upto[np.concatenate([[0], ends[:-1]])]
        lead = starts[upto[ends] > starts]
        keep = np.ones(len(out), bool)
        keep[lead] = out[lead] != 32
        return out[keep], np.concatenate([[0], np.cumsum(keep)])[upto[ends]]


class Lattice:
    """All segmentations of one slice of texts; equal words share their part.

    Pieces never run from a word into the next, since the space mark begins a
    word; ``at`` gives each character's place among the distinct words.
    """

    def __init__(self, vocabulary: Vocabulary, finder: WordFinder, raw: np.ndarray, offsets: np.ndarray):
        self.vocabulary = vocabulary
        rows = len(offsets) - 1
        starts_char = (raw & 0xC0) != 0x80
        chars = np.concatenate([[0], np.cumsum(starts_char)])[offsets]
        has = np.diff(chars) > 0
        text = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        self.first = chars + np.concatenate([[0], np.cumsum(has)])
        self.points = np.full(self.first[-1], SPACE, np.uint32)
        self.row = np.repeat(np.arange(rows), np.diff(self.first))
        body = np.ones(len(self.points), bool)
        body[self.first[:-1][has]] = False
        self.points[body] = np.where(text == SPACE, LITERAL_SPACE, np.where(text == 32, SPACE, text))
        space = self.points == SPACE
        new = np.zeros(len(self.points), bool)
        new[1:] = space[1:] & ~space[:-1]
        new[self.first[:-1][has]] = True
        self.word = np.flatnonzero(new)
        self.word_end = np.append(self.word[1:], len(self.points)) if len(self.word) else self.word
        values = mix(self.points.astype(np.uint64))
        codes, _ = pd.factorize(finder.ranges(values, self.word, self.word_end))
        shown = np.zeros(codes.max(initial=-1) + 1, np.int64)
        shown[codes[::-1]] = np.arange(len(codes))[::-1]
        length = (self.word_end - self.word)[shown]
        base = np.concatenate([[0], np.cumsum(length)])
        self.left = np.repeat(base[1:], length) - np.arange(base[-1])
        chosen = np.repeat(self.word[shown] - base[:-1], length) + np.arange(base[-1])
        size = self.word_end - self.word
        self.at = np.repeat(base[codes] - self.word, size) + np.arange(len(self.points))
        self._weigh(finder, values[chosen])

    def _weigh(self, finder: WordFinder, values: np.ndarray) -> None:
        v, n = self.vocabulary, len(values)
        longest = len(v.hashes)
        self.ids = np.full((n, longest), UNKNOWN, np.int32)
        weights = np.full((n, longest), -np.inf, np.float32)
        weights[:, 0] = v.weights[UNKNOWN]
        sums = finder.sums(values)
        for k in range(1, longest + 1):
            place = np.flatnonzero(self.left >= k)
            if not len(place) or not len(v.hashes[k - 1]):
                continue
            hashes = finder.between(sums, place, place + k)
            maybe = v.likely[hashes & np.uint64(SLOTS - 1)]
            place, hashes = place[maybe], hashes[maybe]
            found = np.minimum(np.searchsorted(v.hashes[k - 1], hashes), len(v.hashes[k - 1]) - 1)
            hit = v.hashes[k - 1][found] == hashes
            ids = v.ids[k - 1][found[hit]]
            self.ids[place[hit], k - 1] = ids
            weights[place[hit], k - 1] = v.weights[ids]
        # Total weight of all endings from each place on, words' last characters first.  A place's chances take the
        # place of its weights, which are not read again.
        ending = np.zeros(n)
        order = np.argsort(self.left.astype(np.uint16) if n and self.left.max() < 1 << 16 else self.left, kind="stable")
        cuts = np.searchsorted(self.left[order], np.arange(1, self.left.max(initial=0) + 2))
        for d, (a, b) in enumerate(zip(cuts, cuts[1:]), 1):
            place, reach = order[a:b], min(d, longest)
            ways = weights[place, :reach]
            for k in range(1, min(reach, d - 1) + 1):
                ways[:, k - 1] += ending[place + k]
            top = ways.max(1)
            ways = np.exp(ways - top[:, None])
            total = ways.sum(1)
            ending[place] = top + np.log(total)
            weights[place, :reach] = ways / total[:, None]
        self.chance = np.maximum(weights, 0, out=weights)

    def draw(self, at: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Length of the piece that ``noise`` (0 to 1) picks at each of the distinct words' places ``at``."""
        size = np.ones(len(at), np.int64)
        upto, open_ = self.chance[at, 0], np.arange(len(at))
        for k in range(1, self.chance.shape[1]):
            more = np.flatnonzero(upto <= noise)
            if not len(more):
                break
            at, noise, open_ = at[more], noise[more], open_[more]
            size[open_] = k + 1
            upto = upto[more] + self.chance[at, k]
        return size

    def walk(self, place: np.ndarray, end: np.ndarray, noise, cuts: np.ndarray) -> None:
        """From each place draw pieces up to ``end``; ``cuts`` gets each piece's length where it begins."""
        while len(place):
            size = np.minimum(self.draw(self.at[place], noise(place)), end - place)
            cuts[place] = size
            place = place + size
            more = place < end
            place, end = place[more], end[more]


@dataclass
class Cuts:
    """One segmentation of every row that has one: pieces' places, and the noisy score of what leaves there."""

    cuts: np.ndarray
    place: np.ndarray
    before: np.ndarray
    leaving: np.ndarray
    log_chance: np.ndarray


def sample(lattice: Lattice, keys: np.ndarray, samples: int) -> tuple[list[Cuts], list[np.ndarray], np.ndarray]:
    """Up to ``samples`` distinct segmentations of each row, which rows have each, and the next noisy score."""
    first, rows = lattice.first, len(lattice.first) - 1
    keys = mix(keys.view(np.uint64))

    def uniform(place: np.ndarray, stream: int) -> np.ndarray:
        row = lattice.row[place]
        bits = mix(keys[row] + mix((place - first[row]).astype(np.uint64) * np.uint64(64) + np.uint64(stream)))
        return ((bits >> np.uint64(11)) + 0.5) * 2.0 ** -53

    filled = np.diff(first) > 0
    bits = mix(keys + np.uint64(0x6A09E667F3BCC909))
    score = -np.log(-np.log(((bits >> np.uint64(11)) + 0.5) * 2.0 ** -53))
    paths, present, taken = [], [], []
    leave_path, leave_at = np.full(rows, -1), np.zeros(rows, np.int64)
    alive = np.ones(rows, bool)
    for k in range(samples):
        cuts = np.zeros(len(lattice.points), np.uint16)
        begin = first[:-1].copy()
        if k:
            # Keep what comes before the place of leaving, take one of the ways not taken there, and go on.
            going = np.flatnonzero(alive & filled)
            place = leave_at[going]
            for j, path in enumerate(paths):
                mine = going[leave_path[going] == j]
                held = np.zeros(rows, np.int64)
                held[mine] = leave_at[mine] - first[mine]
                copy = np.repeat(first[:-1] - np.cumsum(held) + held, held) + np.arange(held.sum())
                cuts[copy] = path.cuts[copy]
            free = free_ways(lattice, paths, taken, leave_path[going], place)
            upto = np.cumsum(free, 1)
            size = (upto <= (uniform(place, 8 * k + 1) * upto[:, -1])[:, None]).sum(1) + 1
            size = np.minimum(size, np.where(free > 0, np.arange(1, free.shape[1] + 1), 0).max(1))
            cuts[place] = size
            for j in range(len(paths)):
                mine = leave_path[going] == j
                taken[j].append((place[mine], size[mine]))
            word = np.searchsorted(lattice.word, place, side="right") - 1
            end = lattice.word_end[word]
            rest = place + size < end
            lattice.walk((place + size)[rest], end[rest], lambda p: uniform(p, 8 * k + 2), cuts)
            begin[going] = end
        word = np.flatnonzero((lattice.word >= begin[lattice.row[lattice.word]]) & alive[lattice.row[lattice.word]])
        lattice.walk(lattice.word[word], lattice.word_end[word], lambda p: uniform(p, 8 * k + 2), cuts)
        place = np.flatnonzero(cuts)
        row = lattice.row[place]
        chance = lattice.chance[lattice.at[place], cuts[place] - 1].astype(float)
        logs = np.log(chance)
        sums = np.concatenate([[0.0], np.cumsum(logs)])
        start = np.searchsorted(place, first)
        before = sums[:-1] - sums[start[row]]
        with np.errstate(divide="ignore"):
            others = before + np.log(np.where(1 - chance > 1e-6, 1 - chance, 0))
        noise = np.log(-np.log(uniform(place, 8 * k + 3)))
        leaving = np.where(others > -np.inf, -np.logaddexp(-score[row], noise - others), -np.inf)
        if k:
            leaving[place <= leave_at[row]] = -np.inf
        # Summed row by row, so that neighbours in a slice leave no rounding behind.
        total = np.where(np.diff(start) > 0, np.add.reduceat(np.append(logs, 0.0), start[:-1]), 0.0)
        paths.append(Cuts(cuts, place, before, leaving, total))
        present.append(alive.copy())
        taken.append([])
        if k:
            # What still leaves at the same place has lost the way just taken.
            for j, path in enumerate(paths[:-1]):
                mine = going[leave_path[going] == j]
                at = np.searchsorted(path.place, leave_at[mine])
                free = free_ways(lattice, paths, taken, np.full(len(mine), j), leave_at[mine])
                with np.errstate(divide="ignore"):
                    others = path.before[at] + np.log(np.where(free.sum(1) > 1e-6, free.sum(1), 0))
                noise = np.log(-np.log(uniform(leave_at[mine], 8 * k + 4)))
                path.leaving[at] = np.where(others > -np.inf, -np.logaddexp(-score[mine], noise - others), -np.inf)
        best = np.full(rows, -np.inf)
        for j, path in enumerate(paths):
            row = lattice.row[path.place]
            start = np.searchsorted(row, np.arange(rows))
            mine = np.full(rows, -np.inf)
            held = np.bincount(row, minlength=rows) > 0
            if held.any():
                mine[held] = np.maximum.reduceat(path.leaving, start[held])
            wins = mine > best
            hit = path.leaving == np.where(wins, mine, np.nan)[row]
            leave_at[row[hit]], leave_path[wins] = path.place[hit], j
            best = np.where(wins, mine, best)
        score, alive = best, best > -np.inf
    return paths, present, score


def free_ways(lattice: Lattice, paths: list[Cuts], taken: list, which: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Chances of the next pieces at places of the paths ``which``, 0 for those that a segmentation took."""
    free = lattice.chance[lattice.at[place]]
    order = np.argsort(place)
    for j, path in enumerate(paths):
        mine = np.flatnonzero(which == j)
        free[mine, path.cuts[place[mine]] - 1] = 0
        for at, size in taken[j] if len(place) else ():
            found = order[np.minimum(np.searchsorted(place[order], at), len(place) - 1)]
            same = (place[found] == at) & (which[found] == j)
            free[found[same], size[same] - 1] = 0
    return free


def _ids(lattice: Lattice, path: Cuts) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of a path, characters without a piece spelled in bytes, and where each row ends."""
    place = path.place
    ids = lattice.ids[lattice.at[place], path.cuts[place] - 1]
    unknown = np.flatnonzero(ids == UNKNOWN)
    count = np.ones(len(ids), np.int64)
    points = np.where(lattice.points[place[unknown]] == LITERAL_SPACE, SPACE, lattice.points[place[unknown]])
    count[unknown] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    upto = np.concatenate([[0], np.cumsum(count)])
    out = np.repeat(ids, count)
    if len(unknown):
        spelled = np.frombuffer("".join(map(chr, points.tolist())).encode(), np.uint8)
        out[out == UNKNOWN] = spelled.astype(np.int32) + lattice.vocabulary.first_byte
    return out, upto[np.searchsorted(place, lattice.first[1:])]


_SAMPLE = StructType([StructField("ids", ArrayType(IntegerType())), StructField("log_prob", DoubleType()),
                      StructField("log_inclusion", DoubleType())])


def sample_segmentations(docs: DataFrame, vocabulary: Vocabulary, samples: int = SAMPLES,
                         keep: Sequence[str] = ("doc_id",), key: str = "doc_id") -> DataFrame:
    """Columns ``keep``, ``samples`` and ``exact`` for every whole text.

    Each sample has its piece ids, its log probability, and the log of its
    chance to be among the samples.  A text with fewer segmentations than
    ``samples`` has all of them; null and empty texts have one, without
    pieces.  ``exact`` says that every sample decodes to the text.  Rows with
    equal ``key`` and text get equal samples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        finder, vocabulary = WordFinder(np.zeros(256, bool), fold=False), shared.value
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("log_inclusion", pa.float64())])

        def work(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
            found, exact = [pa.array([], pa.list_(kind))], [pa.array([], pa.bool_())]
            for begin, end, raw, offsets in slices(texts, SLICE):
                lattice = Lattice(vocabulary, finder, raw, offsets)
                paths, present, threshold = sample(lattice, keys.to_numpy()[begin:end], samples)
                good, parts = np.ones(end - begin, bool), []
                for path, there in zip(paths, present):
                    ids, ends = _ids(lattice, path)
                    text, upto = vocabulary.decode(ids, ends)
                    good &= ~there | _equal(raw, offsets, text, np.concatenate([[0], upto]))
                    with np.errstate(divide="ignore", over="ignore"):
                        inclusion = np.log(-np.expm1(-np.exp(path.log_chance - threshold)))
                    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids))
                    parts.append(pa.StructArray.from_arrays([lists, pa.array(path.log_chance), pa.array(inclusion)],
                                                            fields=list(kind)))
                n, there = end - begin, np.stack(present, 1)
                order = (np.arange(len(parts)) * n + np.arange(n)[:, None])[there]
                bounds = np.concatenate([[0], np.cumsum(there.sum(1))]).astype(np.int32)
                found.append(pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays(parts).take(pa.array(order))))
                exact.append(pa.array(good))
            return [pa.concat_arrays(found), pa.concat_arrays(exact)]
        return work

    return map_text(docs, make, [StructField("samples", ArrayType(_SAMPLE)), StructField("exact", BooleanType())], keep,
                    [F.xxhash64(key)])


def _equal(raw: np.ndarray, offsets: np.ndarray, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which rows have the same bytes on both sides."""
    if len(raw) == len(text) and (offsets == ends).all():
        wrong = np.flatnonzero(raw != text)
        good = np.ones(len(offsets) - 1, bool)
        good[np.searchsorted(offsets, wrong, side="right") - 1] = False
        return good
    return np.array([raw[a:b].tobytes() == text[c:d].tobytes()
                     for a, b, c, d in zip(offsets, offsets[1:], ends, ends[1:])], bool)


def model_in(folder: str | None = None) -> str:
    """The SentencePiece model file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    return str(min(Path(folder or os.environ["TOKENIZER_DIR"]).glob("*.model")))


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of each of the ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return sample_segmentations(docs, Vocabulary.load(model_in()))
