"""Documents that share nearly all of their word shingles: an exact grouped prefix join.

Two sets that overlap enough must share one of their first few members, once
all sets are sorted in one common order, in which rare shingles come first.
This is asked twice. At first the order starts with a fifth of all shingles,
picked by their hash, so that only these have to be counted over the corpus.
Most sets turn out to share none of their first members with any other, and
are done. The others are sorted again by all of their shingles. Sets of equal
size whose first members are then the same form a group. Groups are compared
before their members are, and only what passes the filters on size and
position is looked at word for word.

A large family of near copies would still give every pair of its members. So
each group is first compared with one other group for every shingle, the one
that has the fewest rare shingles of its own, usually the common original.
Whatever that connects needs no second look; all other pairs get one, in tiles:
sets of one family that share a shingle are compared with those of another
within one row, and only pairs that pass every filter become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.session import cut_lineage

SHINGLE_WORDS = 3
MIN_PERCENT = 90
# One shingle in so many is counted over the whole corpus.
SPREAD = 5
# 64-bit words of the digest that bounds how much two sets differ.
PARITY_WORDS = 8
# About so many sets of one family are compared with as many of another at once.
TILE_SETS = 256
# Bits of the map that sorts out texts nobody asks for: 8 MB for any number of texts.
KEY_MAP_BITS = 1 << 26
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes.

    Words stand between ASCII blanks, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; null and blank texts have none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.int64)
    if len(words) < shingle_words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64).view(np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = len(words) - shingle_words + 1
    found = hashes[:runs].copy()
    for i in range(1, shingle_words):
        found = (found ^ (found >> np.uint64(29))) * _MIX + hashes[i:i + runs]
    found = (found ^ (found >> np.uint64(32))) * _MIX
    found ^= found >> np.uint64(29)
    return np.unique(found.view(np.int64))


def _allowed(size, min_percent: int):
    """How many members of a set may be missing from a set that it links with."""
    return size * (100 - min_percent) // 100


def _first_members(found: np.ndarray, min_percent: int) -> np.ndarray:
    """The members that can be among the first few in the common order."""
    first = found[found % SPREAD == 0]
    return first if len(first) > _allowed(len(found), min_percent) else found


def _parity(found: np.ndarray) -> np.ndarray:
    """A digest in which two sets differ in no more bits than they have unshared members."""
    at = (found.view(np.uint64) >> np.uint64(40)) % np.uint64(64 * PARITY_WORDS)
    bits = np.bincount(at.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def _digests(sets: list[np.ndarray]) -> pa.StringArray:
    return pa.array([xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets], pa.string())


def _summaries(docs: DataFrame, min_percent: int, shingle_words: int) -> DataFrame:
    """Per row: ``doc_id``, ``row_key``, ``n_shingles``, the set's ``digest``, its ``members`` that count, and ``parity``.

    ``n_first`` of the ``n_members`` members belong to the first part of the common order.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), shingle_words) for text in batch.column("text")]
            members = [_first_members(s, min_percent) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([np.count_nonzero(s % SPREAD == 0) for s in sets], pa.int64()),
                 pa.array([len(m) for m in members], pa.int64()), _digests(sets),
                 _lists(members), _lists([_parity(s) for s in sets])],
                ["doc_id", "row_key", "n_shingles", "n_first", "n_members", "digest", "members", "parity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(summarise, f"doc_id {kind}, row_key long, n_shingles long, n_first long, "
                                      "n_members long, digest string, members array<long>, parity array<long>")


def _with_likely_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose hash ``key`` is ``wanted``, and a few others, told apart where the rows lie.

    One bit for the keys that share a remainder is sent everywhere, so that
    only the rows left have to be dealt out to look for their exact key.
    """
    bit = F.pmod(key, F.lit(KEY_MAP_BITS))
    maps = wanted.groupBy(F.bitmap_bucket_number(bit).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    at = F.bitmap_bit_position(bit).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(maps), (F.bitmap_bucket_number(bit) == F.col("_part")) & (F.getbit(byte, at % 8) == 1), "left_semi")


def _full_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``set_id`` and all ``shingles`` of every row whose text still gives the set's ``digest``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("digest"), _digests(sets), _lists(sets)],
                                             ["set_id", "digest", "found", "shingles"])

    return (texts.select("set_id", "digest", "text").mapInArrow(build, "set_id long, digest string, found string, shingles array<long>")
            .where("found = digest").select("set_id", "shingles"))


def _prefixes(sets: DataFrame, min_percent: int, spread: int) -> DataFrame:
    """The first members of every set that other sets hold too: ``set_id``, ``n_shingles``, ``prefix``.

    ``prefix`` lists (position, shingle). Shingles that no other set holds
    take up positions, but need no row; a set with none left links with no other.
    The order starts with one shingle in ``spread``, ``n_first`` of each set.
    """
    # Counting the sets by id lets both sides of the join read one and the same shuffle.
    # They do only if both leave out the same rows, so the ids that no join can match go first.
    rows = sets.where("set_id is not null").select("set_id", F.explode("members").alias("shingle")).repartition("shingle")
    common = rows.groupBy("shingle").agg(F.count("set_id").alias("holders")).where("holders > 1")
    whole, later = Window.partitionBy("set_id"), F.pmod("shingle", F.lit(spread)) != 0
    ranked = rows.join(common.withColumn("holders", F.col("holders").cast("int")), "shingle").select(
        "set_id", "shingle", later.alias("later"), (F.row_number().over(whole.orderBy(later, "holders", "shingle")) - 1).alias("rank"),
        F.count(F.when(~later, 1)).over(whole).alias("early_shared"), F.count(F.when(later, 1)).over(whole).alias("late_shared"))
    # Unshared shingles come before the shared ones of their part of the order.
    unshared = (F.col("n_first") - F.col("early_shared")
                + F.when(F.col("later"), F.col("n_members") - F.col("n_first") - F.col("late_shared")).otherwise(0))
    placed = (ranked.join(sets.select("set_id", "n_shingles", "n_first", "n_members"), "set_id")
              .withColumn("at", (F.col("rank") + unshared).cast("int"))
              .where(F.col("at") <= F.expr(f"n_shingles * {100 - min_percent} div 100")))
    return placed.groupBy("set_id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("at", "shingle"))).alias("prefix"))


def _enough_left(min_percent: int, n_a: Column, at_a: Column, n_b: Column, at_b: Column) -> Column:
    """Whether sets of these sizes whose first common member stands at these positions can share enough members."""
    return (100 + min_percent) * F.least(n_a - at_a, n_b - at_b) >= min_percent * (n_a + n_b)


def _may_link(min_percent: int, a: str, b: str) -> Column:
    """The same for rows of ``a`` and ``b`` with ``n_shingles`` and ``at``."""
    return _enough_left(min_percent, *[F.col(f"{side}.{c}") for side in (a, b) for c in ("n_shingles", "at")])


def _alike(min_percent: int, a: Column, b: Column) -> Column:
    """Whether two sets of a tile pass the filters on size, position and parity."""
    unlike = sum((F.bit_count(a["parity"][i].bitwiseXOR(b["parity"][i])) for i in range(PARITY_WORDS)), F.lit(0))
    return (_enough_left(min_percent, a["n_shingles"], a["at"], b["n_shingles"], b["at"])
            & ((100 + min_percent) * unlike <= (100 - min_percent) * (a["n_shingles"] + b["n_shingles"])))


def _links(pairs: DataFrame, sets: DataFrame, full: DataFrame, min_percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) of sets that overlap enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                       F.col("parity").alias(f"parity_{side}")), side)
    total = F.col("n_a") + F.col("n_b")
    unlike = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    # The pairs left are few and short next to the sets; once written, their size is known when the join is planned.
    pairs = cut_lineage(pairs.where((100 + min_percent) * unlike <= (100 - min_percent) * total)
                        .select("a", "b", total.alias("total")), "set_pairs")
    met = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    full = full.join(met, "set_id", "left_semi")
    for side in "ab":
        pairs = pairs.join(full.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where((100 + min_percent) * shared >= min_percent * F.col("total")).select("a", "b")


def _likely_pairs(groups: DataFrame, members: DataFrame, min_percent: int) -> DataFrame:
    """Each set with its group's first, and each group's first with one other for every shingle; few for each set."""
    placed = groups.select("leader", "n_shingles", F.inline("prefix")).withColumn(
        "about", F.floor(F.log("n_shingles") / F.log(F.lit(100 / min_percent))))
    hubs = placed.groupBy("shingle", "about").agg(F.min(F.struct("at", "leader", "n_shingles")).alias("hub"))
    met = (placed.alias("p").join(hubs.select("shingle", "about", "hub.*").alias("h"), ["shingle", "about"])
           .where(F.col("p.leader") != F.col("h.leader")).where(_may_link(min_percent, "p", "h"))
           .groupBy(F.col("p.leader").alias("a"), F.col("h.leader").alias("b")).agg(F.count("*").alias("times")))
    best = met.groupBy("a").agg(F.max_by("b", F.struct("times", "b")).alias("b"))
    return best.unionByName(members.where("set_id <> leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b")))


def _other_pairs(groups: DataFrame, members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """All pairs of the given sets that may link and that ``root`` does not yet put together."""
    parts = members.groupBy("leader", "root").agg(F.count("*").alias("n_sets"))
    placed = groups.join(parts, "leader").select("leader", "root", "n_sets", "n_shingles", F.inline("prefix"))
    # The most favourable size and place of each root's groups: what fails here fails for all of them.
    roots = placed.groupBy("shingle", "root").agg(F.min("n_shingles").alias("n_shingles"), F.sum("n_sets").alias("n_sets"),
                                                  F.min(F.col("at") - F.col("n_shingles")).alias("_left"))
    roots = roots.select("shingle", "root", "n_sets", "n_shingles", (F.col("_left") + F.col("n_shingles")).alias("at"))
    apart = cut_lineage(roots.alias("x").join(roots.alias("y"), "shingle").where("x.root < y.root").where(_may_link(min_percent, "x", "y"))
                        .select("shingle", *[F.col(f"{x}.{c}").alias(f"{c}_{side}") for x, side in ("xa", "yb") for c in ("root", "n_sets")]),
                        "apart_roots")
    met = apart.select("shingle", F.inline(F.array(*[F.struct(F.col(f"root_{x}").alias("root"), F.col(f"n_sets_{x}").alias("of")) for x in "ab"])))
    tile = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("of") / TILE_SETS))
    tiles = cut_lineage(placed.join(met.distinct(), ["shingle", "root"]).join(members, ["leader", "root"])
                        .join(sets.select("set_id", "parity"), "set_id").groupBy("shingle", "root", tile.alias("tile"))
                        .agg(F.collect_list(F.struct("set_id", "n_shingles", "at", "parity")).alias("sets")), "set_tiles")
    for side in "ab":
        apart = apart.join(tiles.select("shingle", F.col("root").alias(f"root_{side}"), F.col("sets").alias(f"sets_{side}")),
                           ["shingle", f"root_{side}"])
    near = F.flatten(F.transform("sets_a", lambda a: F.transform(
        F.filter("sets_b", lambda b: _alike(min_percent, a, b)), lambda b: F.struct(a["set_id"].alias("a"), b["set_id"].alias("b")))))
    return apart.select(F.inline(near)).distinct()


def similar_documents(docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents link if ``min_percent`` or more of all the distinct shingles
    that either holds are in both. ``component_id`` is the smallest ``doc_id``
    that links lead to, the document's own included. A null or blank text has
    no shingles and links with nothing. Repeated rows stay, and no other
    column matters. A null ``doc_id`` is never the smallest; a group with no
    other id has a null ``component_id``.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    # Rows are numbered once, as they are written; a set goes by its first row.
    rows = cut_lineage(_summaries(docs, min_percent, shingle_words).withColumn("set_id", F.monotonically_increasing_id()), "shingles")
    firsts = cut_lineage(rows.where("digest is not null").groupBy("digest")
                         .agg(F.min("set_id").alias("set_id"), F.min("doc_id").alias("first_id")), "shingle_sets")
    sets = rows.join(firsts.select("set_id"), "set_id", "left_semi")
    coarse = _prefixes(sets, min_percent, SPREAD).select("set_id")
    wanted = cut_lineage(sets.join(coarse, "set_id", "left_semi").select("set_id", "digest", "row_key"), "wanted_sets")
    texts = _with_likely_keys(docs, wanted, "row_key").join(wanted, "row_key").dropDuplicates(["row_key"])
    full = cut_lineage(_full_sets(texts, shingle_words), "full_sets")

    size = F.size("shingles").cast("long")
    prefixes = cut_lineage(_prefixes(full.select("set_id", *[size.alias(n) for n in ("n_shingles", "n_first", "n_members")],
                                                 F.col("shingles").alias("members")), min_percent, 1), "prefixes")
    groups = cut_lineage(prefixes.groupBy("n_shingles", "prefix").agg(F.min("set_id").alias("leader")), "prefix_groups")
    members = cut_lineage(prefixes.join(groups, ["n_shingles", "prefix"]).select("set_id", "leader"), "prefix_members")
    links = cut_lineage(_links(_likely_pairs(groups, members, min_percent), sets, full, min_percent), "links")
    # First one set for each group and root, then whatever these leave apart.
    for every_set in (False, True):
        roots = connected_components(links).withColumnRenamed("node", "set_id")
        apart = cut_lineage(members.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "prefix_members")
        if not every_set:
            apart = apart.groupBy("leader", "root").agg(F.min("set_id").alias("set_id"))
        more = cut_lineage(_links(_other_pairs(groups, apart, sets, min_percent), sets, full, min_percent), "links")
        links = links.unionByName(more)
    if not more.isEmpty():
        roots = connected_components(links).withColumnRenamed("node", "set_id")

    rooted = firsts.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(smallest, "root").select("digest", "component_id")
    return rows.select("doc_id", "n_shingles", "digest").join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
