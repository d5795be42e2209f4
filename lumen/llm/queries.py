"""The corpus operators applied to the stored tables ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm import exact_dedup, packing, pages, personal_data, quality, quality_model, secrets, similarity, tokens, url_filter, whitening
from lumen.llm import training_order as order
from lumen.llm import vector_codes as compression
from lumen.llm.spans import of_kinds, span_list
from lumen.session import scratch_path
from lumen.sources.tables import load


def _span_report(found: DataFrame, base: list[str]) -> DataFrame:
    listed = of_kinds(F.col("findings"), base)
    counts = [F.size(of_kinds(F.col("findings"), [k])).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(span_list(listed).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.col("findings")).alias("spans"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicate_groups(load(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and keys in each document, with their positions."""
    found = secrets.find_secrets(load(spark, data_dir, "documents"))
    return _span_report(found, [r.kind for r in secrets.BASE_RULES])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, with its positions."""
    found = personal_data.find_personal_data(load(spark, data_dir, "documents"))
    return _span_report(found, [r.kind for r in personal_data.BASE_RULES])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, token measures and the verdict for each document."""
    return quality.fitted_quality_measures(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    coded = tokens.encode_and_decode(load(spark, data_dir, "documents"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each page."""
    found = pages.extract_main_text(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return url_filter.judge_urls(load(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(load(spark, data_dir, "documents"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of the shards, which are written below the session's checkpoint folder."""
    sequences = order.token_sequences(load(spark, data_dir, "documents"))
    return order.write_in_order(sequences, scratch_path(spark, "training-order"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similarity.similar_groups(load(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as one byte per part, with what the compression loses."""
    coded, books = compression.compress_vectors(load(spark, data_dir, "embeddings"))
    return compression.with_label_error(coded).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                                                      F.lit(compression.codebook_digest(books)).alias("codebooks_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    return quality_model.quality_scores(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and principal component.

    ``deviation`` is NULL where it does not fit 64 bits, which takes some ten million distinct vectors.
    """
    rows, model, error = whitening.whiten_vectors(load(spark, data_dir, "embeddings"), offset=1_000_000)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
