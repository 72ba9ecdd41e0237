"""The corpus jobs over the tables of a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm import (
    fingerprints, licenses, near_duplicates, packing, personal_data, quality_rules, repeated_passages, secrets,
    url_filter,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, by pairs of words."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), shingle_words=2)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _with_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the plain kinds, a digest of their spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return _with_digests(secrets.find_secrets(_documents(spark, folder)), ("assign", "access", "hex"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited copy and to the next document."""
    return fingerprints.edit_resistance(_documents(spark, folder))


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return _with_digests(personal_data.find_personal_data(_documents(spark, folder)), personal_data.KINDS)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    kept = repeated_passages.remove_repeats(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license each document declares, if any."""
    return licenses.find_licenses(_documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    return url_filter.filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict for every document."""
    return quality_rules.quality_report(_documents(spark, folder))


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the training batches."""
    return packing.pack_tokens(_documents(spark, folder))
