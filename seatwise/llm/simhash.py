"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

A fingerprint has 64 bits. Two fingerprints within three bits agree in at
least one of four 16-bit bands, so only fingerprints that share (a prefix of)
a band are compared. Each such block is cut into tiles of equal population
count; tile pairs whose counts differ by more than the radius cannot hold a
link and are never formed. The others are compared exactly, every fingerprint
against every other, with numpy's exclusive-or and bit count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints that share a block on average, and that a tile holds at most.
BLOCK_ROWS = 8192
TILE_ROWS = 4096
# Shingles, and pairs of a tile, that are expanded in memory at once.
CHUNK_SHINGLES = 1 << 16
CHUNK_PAIRS = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A bit is set if more than half of the word shingles (repeats counted) have
    it set in their XXH64. A text with fewer words is one shingle; null and
    blank texts have the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            if len(words) > shingle_words else [b" ".join(words)])
    total = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, HASH_SEED) for run in runs), "<u8", total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK_SHINGLES):
        part = hashes[at:at + CHUNK_SHINGLES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", column: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in ``column`` (bigint, never null)."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(column, of(text))


def _forest(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the pairs connect, at most one for each node."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = new[new]
        if (new == root).all():
            found = np.flatnonzero(root != np.arange(size))
            return found, root[found]
        root = new


def tile_links(a: np.ndarray, b: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of two tiles, thinned to a spanning forest."""
    step = max(1, CHUNK_PAIRS // max(1, len(b)))
    rows, cols = [], []
    for at in range(0, len(a), step):
        near = np.bitwise_count(a[at:at + step, None] ^ b[None, :]) <= max_distance
        i, j = np.nonzero(near)
        rows.append(i + at)
        cols.append(j + len(a))
    left, right = np.concatenate(rows), np.concatenate(cols)
    if not len(left):
        return a[:0], a[:0]
    both = np.concatenate([a, b])
    # A tile that is compared with itself holds each fingerprint twice.
    values, at = np.unique(both, return_inverse=True)
    u, v = _forest(at[left], at[right], len(values))
    return values[u], values[v]


def links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one distinct non-null ``fingerprint`` per row. Only
    a spanning forest of each tile pair is returned, so a large group of near
    copies yields a few edges for each member and not all its pairs.
    """
    bands = max_distance + 1
    width = 64 // bands
    total = fingerprints.count()
    bits = min(width, max(0, math.ceil(math.log2(max(1, total) / BLOCK_ROWS))))
    mask = (1 << bits) - 1
    band = [F.shiftrightunsigned("fingerprint", i * width + width - bits).bitwiseAND(F.lit(mask))
            + F.lit(i << width) for i in range(bands)]
    placed = fingerprints.select("fingerprint", F.bit_count("fingerprint").alias("ones"),
                                 F.explode(F.array(*band)).alias("block"))
    # A block and count with more rows than a tile is dealt over several tiles.
    crowded = (placed.groupBy("block", "ones").count().where(F.col("count") > TILE_ROWS)
               .select("block", "ones", F.ceil(F.col("count") / TILE_ROWS * 1.25).alias("parts")))
    tiles = (placed.join(crowded, ["block", "ones"], "left")
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))))
             .groupBy("block", "ones", "part").agg(F.collect_list("fingerprint").alias("rows")))
    tiles = cut_lineage(tiles, "tiles")
    left = tiles.select("block", F.col("ones").alias("from_ones"), F.col("part").alias("from_part"),
                        F.col("rows").alias("from_rows"),
                        F.explode(F.sequence("ones", F.col("ones") + max_distance)).alias("ones"))
    pairs = (left.join(tiles, ["block", "ones"])
             .where("ones > from_ones or part >= from_part").select("from_rows", "rows"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                u, v = tile_links(a.values.to_numpy().view(np.uint64),
                                  b.values.to_numpy().view(np.uint64), max_distance)
                if len(u):
                    yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)),
                                                      pa.array(v.view(np.int64))], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long").distinct()


def _rooted(firsts: DataFrame, max_distance: int) -> DataFrame:
    """``firsts``, one row per fingerprint, with the ``root`` of the fingerprint's group."""
    roots = connected_components(links(firsts.select("fingerprint"), max_distance))
    return (firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("root", F.coalesce("root", "fingerprint")))


def near_duplicates(docs: DataFrame, max_distance: int = MAX_DISTANCE,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents link if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, the document's own included. Null, empty and blank texts share the
    fingerprint zero. Repeated rows stay. A null ``doc_id`` is never the
    smallest; a group with no other id has a null ``component_id``. Other
    columns of ``docs`` are ignored.
    """
    marked = cut_lineage(with_fingerprint(docs.select("doc_id", "text"), shingle_words=shingle_words)
                         .drop("text"), "fingerprints")
    firsts = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                         "fingerprints")
    rooted = _rooted(firsts, max_distance)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, max_distance: int = MAX_DISTANCE,
                  shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` for every near-duplicate group, with all its columns.

    It is the row with the smallest ``doc_id``; null comes after all others.
    Among rows that repeat an id, a hash of the whole row decides, so the
    choice does not depend on how the table is laid out.
    """
    row_hash = F.xxhash64(*[docs[c] for c in docs.columns])
    marked = with_fingerprint(docs.select("doc_id", "text", row_hash.alias("row_hash")), shingle_words=shingle_words)
    rows = cut_lineage(marked.drop("text"), "fingerprints").groupBy("fingerprint", "doc_id", "row_hash").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash", "copies")
    firsts = cut_lineage(rows.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprints")
    chosen = cut_lineage(_rooted(firsts, max_distance).groupBy("root").agg(F.min("first").alias("first")).select("first.*"), "survivors")

    def kept(keys: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (row_hash == keys["row_hash"])
        return docs.join(keys, same, "left_semi")

    # Only rows that are repeated as a whole are still there more than once.
    return kept(chosen.where("copies = 1")).unionByName(kept(chosen.where("copies > 1")).dropDuplicates())
