"""Dense numbering of rows in order, without funnelling a group into one task.

A window with no partition key sends every row to one task, and a window
over a hot group (a session a third of all requests ask for) sends that
group to one task. Instead rows are range-partitioned by (group, order), so
a hot group is spread over several ranges; each range is counted, the
counts become offsets with a window over one row per (group, range), and
rows are numbered inside their range. The only grouped step is over the
small per-range counts. The ranged rows are checkpointed, because the range
bounds are sampled and must be the same for the counts and the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.session import cut_lineage


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "row_no",
                group: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` within each ``group``.

    ``order`` must be unique within a group.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # The range bounds come from a random sample, so two evaluations of the
    # range shuffle may cut the rows differently. The ranged rows are
    # therefore materialised once, and both the counts and the numbering
    # below read the same ranges.
    parted = cut_lineage(df.repartitionByRange(n, *[F.col(g) for g in group], *order_cols)
                         .withColumn("_range", F.spark_partition_id()))
    counts = parted.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    # one row per (group, range): at most ``n`` rows per group, and at most
    # ``n`` rows in all when there is no group
    keys = [F.col(g) for g in group] or [F.lit(0)]
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_range", F.sum("_n").over(earlier).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range", *group).orderBy(*order_cols))
    # null-safe match, so rows whose group has a null part are numbered too
    offsets = offsets.select(*[F.col(g).alias(f"_o_{g}") for g in group],
                             F.col("_range").alias("_o_range"), "_offset")
    match = F.col("_range") == F.col("_o_range")
    for g in group:
        match = match & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    return (parted.withColumn("_within", within)
            .join(offsets, match)
            .drop(*[f"_o_{g}" for g in group], "_o_range")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_within")).cast("long"))
            .drop("_range", "_within", "_offset"))


def next_ids(df: DataFrame, existing: DataFrame, id_col: str, order: str, name: str) -> DataFrame:
    """Give rows new ids after the largest existing one, in ``order``."""
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_top"))
    numbered = number_rows(df, [order], "_k")
    # one-row maximum, broadcast to every task
    return (numbered.crossJoin(F.broadcast(top))
            .withColumn(name, F.col("_top") + F.col("_k")).drop("_top", "_k"))
