"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns a DataFrame,
which is written as Parquet and read again before the next stage, so a lost
executor costs part of one stage at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import decontaminate, language, lines, packing, simhash
from seatwise.llm.text import BLANKS
from seatwise.session import cut_lineage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letter or are far from every language learned."""
    model = language.fit_languages(docs.where(~language.held_out(F.col("doc_id"))))
    return docs.where(~language.predict_language(F.col("text"), model)["rejected"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that follow a template many documents share, from all but one of them.

    Documents of which nothing is left go too; those that were empty before stay.
    """
    left = lines.drop_recurring_lines(docs)
    return left.where((F.col("n_dropped_lines") == 0) | (F.btrim("text", F.lit(BLANKS)) != "")).drop("n_dropped_lines")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the smallest id, or one without an id if there is no other."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.remove_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences, ids included."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
