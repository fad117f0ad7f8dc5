"""Lazy access to the domain tables.

``Tables`` hands out each table as a DataFrame read under its declared
schema, either from ``<path>/<name>.parquet`` (a file or a folder of part
files) or from DataFrames given directly, which is how tests feed small
hand-built rows. Nothing is read until a plan runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.sources.schemas import RAW_TABLES, schema_of


class Tables:
    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: dict[str, DataFrame] | None = None, deduplicated: bool = False,
                 derived: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else None
        self._frames = dict(frames or {})
        # True for curated tables, whose exact repeats were dropped on ingest
        self.deduplicated = deduplicated
        self._derived = dict(derived or {})

    @classmethod
    def at(cls, spark: SparkSession, path: str, deduplicated: bool = False) -> "Tables":
        return cls(spark, path=path, deduplicated=deduplicated)

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        return cls(spark, frames=frames)

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """The table as stored, every row including exact repeats."""
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"no table {name!r} given")
            self._frames[name] = (self.spark.read.schema(schema_of(name))
                                  .parquet(self.location(name)))
        return self._frames[name]

    def distinct(self, name: str, by: str | None = None) -> DataFrame:
        """The table with exact repeated rows kept once.

        ``by`` names a column that the rows are joined on next. Repeats agree
        on it, so they meet when rows are dealt out by it alone, and the join
        needs no second shuffle.
        """
        if self.deduplicated:
            return self.raw(name)
        rows = self.raw(name)
        return (rows.repartition(by) if by else rows).dropDuplicates()

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy that serves ``df`` as ``name`` and the other tables as before.

        Derived tables given earlier are dropped: they were built from the
        old version of the table.
        """
        frames = {n: self.raw(n) for n in RAW_TABLES if n != name and self._has(n)}
        frames[name] = df
        return Tables(self.spark, frames=frames, deduplicated=self.deduplicated)

    def with_derived(self, name: str, df: DataFrame) -> "Tables":
        """A copy that serves an already built derived table (such as a
        written ledger) instead of recomputing it from the tables."""
        frames = {n: self.raw(n) for n in RAW_TABLES if self._has(n)}
        return Tables(self.spark, frames=frames, deduplicated=self.deduplicated,
                      derived={**self._derived, name: df})

    def derived(self, name: str) -> DataFrame | None:
        """The derived table given with ``with_derived``, if any."""
        return self._derived.get(name)

    def _has(self, name: str) -> bool:
        return name in self._frames or self.path is not None

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.raw(name)
        raise AttributeError(name)
