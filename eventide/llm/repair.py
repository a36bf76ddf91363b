"""Repair the structure of conversations with the cheapest edits.

A training example needs an optional system turn and then pairs of a user and an
assistant turn.  The ways to edit a conversation into that form make a lattice:
a node is a number of turns read and what the repaired conversation ends in, an
arc is an edit with a whole-number cost.  An auction finds the shortest paths:
node prices rise while a path extends and contracts, until the prices are the
distances to the end.  Arcs whose cost equals the difference of their prices are
tight; following them, first letters first, gives the repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.scratch import Scratch

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED = 5
SPACES = " \t\n\x0b\x0c\r"

# What a repaired conversation ends in: nothing, a system turn, a user turn, a reply.
NOTHING, SYSTEM, USER, REPLY = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": REPLY}, REPLY: {"u": USER}}
ROLES = {USER: "user", REPLY: "assistant"}
COMPLETE = (NOTHING, REPLY)
AHEAD = {NOTHING: range(4), SYSTEM: (SYSTEM, USER, REPLY), USER: (USER, REPLY), REPLY: (USER, REPLY)}


def _arcs(turn: str, state: int) -> list[tuple[str, int, bool, int]]:
    """Edits at a node: letter, cost, whether it reads the turn, and the state that follows.

    ``turn`` is a fault (b, d, t, or - for none) and the role's initial, or empty after the last turn.
    """
    forced = USER if state != USER else REPLY
    arcs = [(INSERT, COST[INSERT], False, forced)]
    if not turn:
        return arcs + [("", 0, True, state)] * (state in COMPLETE)
    arcs.append((DELETE, COST[DELETE], True, state))
    if turn[0] not in "bd":
        extra = TRUNCATED * (turn[0] == "t")
        arcs.append((REROLE, COST[REROLE] + extra, True, forced))
        if turn[1] in NEXT[state]:
            arcs.append((KEEP, COST[KEEP] + extra, True, NEXT[state][turn[1]]))
    return arcs


@lru_cache(maxsize=4096)
def settle(turn: str, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Distances to the end from a turn's four nodes, and the first letter of the tight arcs of each.

    ``ahead`` has the converged prices behind the turn.  Each node in turn is the
    origin of a path.  Where the path's last node is cheaper than its best arc,
    its price rises and the path contracts; else the path extends, until it
    reaches a node whose price has converged.
    """
    arcs = [_arcs(turn, state) for state in range(4)]
    # No node is nearer to the end than the nearest one that it can reach.
    price = [min(ahead[s] for s in AHEAD[state]) for state in range(4)]
    settled: set[int] = set()

    def through(arc: tuple[str, int, bool, int]) -> int:
        return arc[1] + (ahead if arc[2] else price)[arc[3]]

    for origin in range(4):
        path = [origin]
        while origin not in settled:
            best = min(arcs[path[-1]], key=through)
            if price[path[-1]] < through(best):
                price[path[-1]] = through(best)
                path = path[:-1] or path
            elif best[2] or best[3] in settled:
                settled.update(path)
            else:
                path.append(best[3])
    first = tuple(min(arc[0] for arc in arcs[state] if through(arc) == price[state]) for state in range(4))
    return tuple(price), first


def cheapest(turns: list[str]) -> tuple[int, str, list[str]]:
    """Cost, edits' letters, and what becomes of each turn, for turns as ``_arcs`` takes them.

    Of the cheapest repairs it is the one whose letters come first in ASCII.  A
    turn becomes a string: u or a for an inserted turn, k for the turn as it is,
    U or A for the turn in another role.
    """
    ahead, cost, letters = (0, 0, 0, 0), 0, []
    for turn in reversed([*turns, ""]):
        price, first = settle(turn, ahead)
        letters.append(first)
        # Only differences decide, and they are few: the same turn mostly meets the same prices again.
        least = min(price)
        ahead, cost = tuple(p - least for p in price), cost + least
    cost += ahead[NOTHING]
    state, audit, made = NOTHING, [], []
    for turn, first in zip([*turns, ""], reversed(letters)):
        new = []
        while first[state] == INSERT:
            audit.append(INSERT)
            state = USER if state != USER else REPLY
            new.append(ROLES[state][0])
        audit.append(first[state])
        if first[state] == KEEP:
            state = NEXT[state][turn[1]]
            new.append("k")
        elif first[state] == REROLE:
            state = USER if state != USER else REPLY
            new.append(ROLES[state][0].upper())
        made.append("".join(new))
    if turns:
        made[-2] += made[-1]
    return cost, "".join(audit), made[:-1]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs of conversations whose pieces follow each other; a conversation is held as two characters a turn."""
    conv, pieces = None, []

    def close() -> list[tuple]:
        codes = "".join(c for _, c in pieces)
        turns = [codes[i:i + 2] for i in range(0, len(codes), 2)]
        cost, audit, made = cheapest(turns)
        roles = codes[1::2]
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        faults = codes[::2]
        counts = [faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost]
        rows, upto = [], 0
        for i, (piece, code) in enumerate(pieces):
            n = len(code) // 2
            rows.append((conv[0], piece, made[upto:upto + n], *(counts if i == 0 else [None] * 5), audit if i == 0 else None))
            upto += n
        return rows

    kinds = [None, pa.int64(), pa.list_(pa.string()), *[pa.int64()] * 5, pa.string()]
    names = ["conv_id", "piece", "made", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def out(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    for batch in batches:
        kinds[0], done = batch["conv_id"].type, []
        for who, piece, codes in zip(*(batch[c].to_pylist() for c in ("conv_id", "piece", "codes"))):
            if (who,) != conv:
                done += close() if pieces else []
                conv, pieces = (who,), []
            pieces.append((piece, codes))
        yield out(done)
    if pieces:
        yield out(close())


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and its repaired turns.

    ``conversations`` has conv_id, turn, role and text.  Turns are taken by
    ``turn``, nulls first, ties by role and text; a null role or text reads as one
    space.  A turn is blank without a character other than white space, else a
    duplicate if an earlier one has its role and text, else truncated if it does
    not end in ``.``, ``!`` or ``?``.  Blank and duplicate turns must go; one that
    stays truncated costs extra.

    The first result has a row per conversation: conv_id, ``gaps`` (turn numbers
    missing between the first and the last), numbers of ``blank``, ``duplicate``
    and ``truncated`` turns, ``illegal`` neighbours by role, the ``cost`` and the
    edits (``audit``, a letter each).  The second has conv_id, ``place`` and
    ``part`` (their order), role and text.

    A long conversation is spread over tasks by range; only two characters a turn
    meet in one task.
    """
    scratch = Scratch(conversations.sparkSession, "repair")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row"))
    same = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(" "), F.col("role"), F.col("text"))))
    # The start of a text and a digest order texts; whole ones would be sampled to find the ranges.
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", F.left("text", F.lit(64)), "same", "row"]
    placed = scratch.write(rows.withColumn("same", same).repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("place", F.monotonically_increasing_id()).drop("row"))
    first = placed.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    initial = F.left("role", F.lit(1))
    turns = placed.select(
        "conv_id", "place", F.shiftright("place", 33).alias("task"), (said == "").alias("blank"),
        F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role")).join(first, "place", "left")
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(~F.col("ended"), "t").otherwise("-")
    pieces = scratch.write(
        turns.groupBy("conv_id", "task").agg(F.array_sort(F.collect_list(
            F.struct("place", F.concat(fault, "role").alias("code")))).alias("turns"))
        .select("conv_id", F.col("turns.place")[0].alias("piece"), F.col("turns.place").alias("places"),
                F.array_join("turns.code", "").alias("codes")))
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    solved = scratch.write(
        pieces.select("conv_id", "piece", "codes").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
        .mapInArrow(_solve, f"conv_id {id_type}, piece long, made array<string>, blank long, duplicate long, "
                            "truncated long, illegal long, cost long, audit string"))
    spans = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    found = solved.where("audit IS NOT NULL").drop("piece", "made").withColumnRenamed("conv_id", "_conv")
    summary = spans.join(found, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")

    made = (solved.select("piece", "made").join(pieces.select("piece", "places"), "piece")
            .select(F.inline(F.arrays_zip("places", "made"))).where("made <> ''")
            .select(F.col("places").alias("place"), F.posexplode(F.split("made", ""))))
    role = (F.when(F.col("col") == "k", F.col("role")).when(F.lower("col") == "u", ROLES[USER]).otherwise(ROLES[REPLY]))
    text = F.when(F.col("col").isin("u", "a"), "").otherwise(F.col("text"))
    repaired = made.join(placed.select("conv_id", "place", "role", "text"), "place").select(
        "conv_id", "place", F.col("pos").alias("part"), role.alias("role"), text.alias("text"))
    return summary, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``: digest of a conversation's ``role:text``, joined by line breaks.

    A digest has to read its text in order, so a conversation streams through one task.
    """
    schema = StructType([repaired.schema["conv_id"]]).add("repaired_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, kind = None, hashlib.sha256(), None

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                              names=schema.names)

        for batch in batches:
            kind, done = batch["conv_id"].type, []
            for who, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if (who,) == conv:
                    digest.update(b"\n")
                else:
                    if conv:
                        done.append((conv[0], digest.hexdigest()))
                    conv, digest = (who,), hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield out(done)
        if conv:
            yield out([(conv[0], digest.hexdigest())])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
            .select("conv_id", "role", "text").mapInArrow(run, schema))


def audit(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired text for each conversation of ``ids`` (column conv_id).

    One without turns has zeros, no edits and the digest of an empty text.
    """
    summary, repaired = repair(conversations)
    ids = ids.select(F.col("conv_id").alias("_id")).distinct()
    known = ids.join(summary, F.col("_id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    whole = known.join(digests(repaired), F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return whole.select(F.col("_id").alias("conv_id"), *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in numbers],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
