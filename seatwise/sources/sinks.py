"""Writing tables and applying keyed changes.

Parquet files are immutable, so a change never edits a table in place: it
builds the new version as a DataFrame (append, keyed update or keyed delete)
and writes it to a new location. Written tables are read back, which also
cuts the plan lineage for the steps that follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return the written table, with a short lineage."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def table_written(spark: SparkSession, path: str) -> bool:
    """True when a previous write to ``path`` finished (its _SUCCESS marker exists)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def append_rows(base: DataFrame, rows: DataFrame) -> DataFrame:
    """The table with ``rows`` added, columns matched by name."""
    return base.unionByName(rows.select(*base.columns))


def keyed_update(base: DataFrame, changes: DataFrame, key: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` of the rows whose key appears in ``changes``."""
    key = list(key)
    renamed = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns],
                             F.lit(True).alias("_hit"))
    joined = base.join(renamed, key, "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in base.columns])


def keyed_delete(base: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """The table without the rows whose key appears in ``keys``."""
    return base.join(keys.select(*key), list(key), "left_anti")


def rows_of_touched_months(base: DataFrame, changes: DataFrame, date: str) -> DataFrame:
    """The rows of ``base`` from every month in which ``changes`` has a row, with the month's first day as ``month``."""
    month = F.trunc(date, "month").alias("month")
    touched = changes.select(month).distinct()  # one row a month, so small enough to send everywhere
    return base.select("*", month).join(F.broadcast(touched), "month", "left_semi")
