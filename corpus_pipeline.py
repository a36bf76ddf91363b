"""Clean a corpus of documents for training, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays,
documents with benchmark passages go, secrets are masked, and what is left is
cut into pieces.  Each stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontaminate, secrets, segmentation, simhash, toxicity
from eventide.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(spark, docs, folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are close."""
    return simhash.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return secrets.redact(docs)


def segment(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled piece ids of every document."""
    return segmentation.sample_segmentations(docs, segmentation.Vocabulary.load(segmentation.model_in()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("segmentation", segment),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, folder))
    return docs
