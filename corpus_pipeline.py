"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of the stored tables. ``run`` writes every stage's result
and reads it again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumen.llm.exact_dedup import drop_exact_duplicates
from lumen.llm.packing import pack_documents
from lumen.llm.quality import fit_bands, keep_good_documents
from lumen.llm.secrets import mask_secrets
from lumen.llm.similarity import drop_near_duplicates
from lumen.session import cut_lineage, discard
from lumen.sources.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language, whose limits come from labelled documents."""
    return keep_good_documents(docs, bands=fit_bands(docs, load(spark, data_dir, "labels")))


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials and keys masked in the text."""
    return mask_secrets(docs, length_col="n_chars")


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        before, docs = docs, cut_lineage(stage(spark, docs, data_dir))
        discard(before)
    return STAGES[-1][1](spark, docs, data_dir)
