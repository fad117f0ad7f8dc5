"""The operators applied to whole tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import (decontaminate, infill, jaccard, language, licenses, lines, packing, quality, simhash, spelling,
                          urls)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts and quality verdict of every document, with cutoffs proven on labelled ones."""
    return quality.judge_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that follow a template shared by many."""
    return lines.drop_recurring_lines(_table(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document the benchmark's items cover."""
    return decontaminate.benchmark_report(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every tokenised document goes in the training sequences."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), keep_ids=False)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    return urls.judge_pages(_table(spark, sf_dir, "pages"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_languages(_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document among those that share nearly all of their word shingles."""
    return jaccard.similar_documents(_table(spark, sf_dir, "documents"))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every word that is used more than a few times, and the common word it is a variant of."""
    return spelling.spelling_variants(_table(spark, sf_dir, "documents"))


def infill_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is rearranged to train infilling, with digests of the output and of the text rebuilt from it."""
    made = infill.fill_in_middle(_table(spark, sf_dir, "documents"))
    back = infill.restored(F.col("form"), F.col("output"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
