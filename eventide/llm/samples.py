"""Held-out folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Parts in which each label's rows are thinned out first.
PARTS = 64


def in_fold(key: str, folds: int, fold: int) -> F.Column:
    """Whether a row's CRC-32 of ``key`` as text falls in ``fold`` of ``folds``; a null key does not."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)) == fold, F.lit(False))


def sample_by_label(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Documents of at most ``most`` rows of each value of ``label``, chosen by a hash of doc_id.

    ``labels`` has columns doc_id and ``label``.  Each value's rows are first
    thinned out in many parts, so that a frequent value is not sorted in one
    task.  The chosen ids are few by construction and are sent to the texts.
    """
    chosen = (labels.select("doc_id", label, F.xxhash64("doc_id").alias("_h"))
              .where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()))
    for part in ([F.pmod("_h", F.lit(PARTS))], []):
        order = Window.partitionBy(label, *part).orderBy("_h", "doc_id")
        chosen = chosen.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most).drop("_n")
    chosen = chosen.drop("_h")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
