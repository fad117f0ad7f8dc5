"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest ``node`` each linked one can reach: ``node``, ``group_id``.

    ``links`` has columns ``a`` and ``b``. Every pass hands the smallest id
    around a node on to it, and then takes over what that id has found itself,
    so that long chains need few passes.
    """
    around = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    found = cut_lineage(around.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("group_id")), "groups")
    while True:
        near = (around.join(found.select(F.col("node").alias("b"), "group_id"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("group_id").alias("near")))
        ahead = found.select(F.col("node").alias("group_id"), F.col("group_id").alias("ahead"))
        new = found.join(near, "node").join(ahead, "group_id").select(
            "node", F.least("group_id", "near", "ahead").alias("group_id"), (F.least("near", "ahead") < F.col("group_id")).alias("moved"))
        new = cut_lineage(new, "groups")
        found = new.drop("moved")
        if new.where("moved").isEmpty():
            return found
