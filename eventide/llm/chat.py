"""Training examples from conversations: one for each assistant turn.

An example holds every turn up to and including one assistant reply, and only
that reply counts for the loss.  Turns are marked; marks that occur inside a
role or text are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
REPLIES = "assistant"
BATCH_CHARS = 4 << 20


def escape(text: str) -> str:
    r"""Text without ``<|``: each ``<``, backslashes, ``|`` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> str:
    """One marked turn; it ends with the end mark."""
    return f"{START}{escape(role).replace(chr(10), BREAK)}\n{escape(text)}{END}"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(END)[:-1]:
        role, text = part.removeprefix(START).split("\n", 1)
        turns.append((unescape(role.replace(BREAK, "\n")), unescape(text)))
    return turns


def expand(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example``, ``text``, ``loss_start`` and ``loss_end`` (characters) of each example.

    Turns are taken by ``turn``, ties by role and text; null roles and texts are
    empty.  Turns after the last reply form a last example without a loss
    range.  Examples of one conversation follow each other in one partition.
    A conversation streams through its task, which holds its text once.
    """
    schema = StructType([conversations.schema["conv_id"], StructField("example", IntegerType()),
                         StructField("text", StringType()), StructField("loss_start", LongType()),
                         StructField("loss_end", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        current, so_far, example, pending = None, "", 0, False
        rows: list[tuple] = []

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [kind, pa.int32(), pa.string(), pa.int64(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)
            rows.clear()
            return batch

        held = 0
        for batch in batches:
            kind = batch.column(0).type
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv,) != current:
                    if pending:
                        rows.append((current[0], example, so_far, len(so_far), len(so_far)))
                    current, so_far, example, pending = (conv,), "", 0, False
                so_far += format_turn(role, text)
                pending = role != REPLIES
                if not pending:
                    end = len(so_far) - len(END)
                    rows.append((conv, example, so_far, end - len(escape(text)), end))
                    example += 1
                    held += len(so_far)
                if held > BATCH_CHARS:
                    yield out()
                    held = 0
        if pending:
            rows.append((current[0], example, so_far, len(so_far), len(so_far)))
        if rows:
            yield out()

    turns = conversations.select("conv_id", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"), "turn")
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .drop("turn").mapInArrow(run, schema))


def digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from their texts.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break for each
    turn) come from the longest example; ``loss_chars`` and ``loss_sha256`` from
    the text in the loss ranges; ``formatted_chars`` adds up all examples.  Needs
    the examples in the order in which ``expand`` returns them.
    """
    schema = StructType([examples.schema["conv_id"], StructField("n_turns", LongType()),
                         StructField("turns_sha256", StringType()), StructField("loss_chars", LongType()),
                         StructField("loss_sha256", StringType()), StructField("formatted_chars", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, text, loss, chars, total = None, "", hashlib.sha256(), 0, 0

        def close() -> tuple:
            turns = read_turns(text)
            whole = hashlib.sha256()
            for role, said in turns:
                whole.update(f"{role}\n{said}\n".encode())
            return current[0], len(turns), whole.hexdigest(), chars, loss.hexdigest(), total

        for batch in batches:
            done = []
            for conv, _, example, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv,) != current:
                    if current:
                        done.append(close())
                    current, loss, chars, total = (conv,), hashlib.sha256(), 0, 0
                text = example
                learned = unescape(text[start:end])
                loss.update(learned.encode())
                chars, total = chars + len(learned), total + len(text)
            yield _rows(done, schema, batch.column(0).type)
            kind = batch.column(0).type
        if current:
            yield _rows([close()], schema, kind)

    return examples.mapInArrow(run, schema)


def _rows(rows: list[tuple], schema: StructType, kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)
