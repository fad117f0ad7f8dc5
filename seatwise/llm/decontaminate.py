"""Finding and removing benchmark passages in training documents.

A test item is normalised to words and cut into windows of ten words; an item
with fewer words is one window. The windows' hashes form the small side of a
join that scans every word position of every document, each hit is verified on
the words themselves, and the hit words of a document are merged into spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.text import let, plain_words
from seatwise.session import cut_lineage

WINDOW_WORDS = 10
# Windows whose hashes are sent to every executor (some 100 bytes each). The
# word positions of a larger benchmark's join are shuffled instead, as hashes
# without their text, with the same result.
MAX_BROADCAST_WINDOWS = 1_000_000
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _places(words: Column, sizes: list[int]) -> Column:
    """``first`` (from 0) and ``key``, a hash, of every run of words with one of the sizes."""
    def of(size: int) -> Column:
        return F.when(F.size(words) >= size, F.transform(
            F.sequence(F.lit(0), F.size(words) - size),
            lambda i: F.struct(i.alias("first"), F.xxhash64(F.slice(words, i + 1, size)).alias("key"))))

    return F.flatten(F.array_compact(F.array(*[of(size) for size in sizes])))


def _stands(words: Column, place: Column) -> Column:
    """Whether the window of ``place`` is what the words say there."""
    return F.array_join(F.slice(words, place["first"] + 1, place["size"]), " ") == place["window"]


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``size``, ``window`` (words joined by blanks), ``items``.

    Null texts and texts without a word have no window. ``items`` holds the
    distinct non-null ``item_id`` of the items with the window.
    """
    words = (benchmark.select("item_id", plain_words(F.col("text")).alias("words"))
             .where(F.size("words") > 0)
             .withColumn("size", F.least(F.size("words"), F.lit(window_words))))
    starts = words.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    return (starts.select("item_id", "size", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("window"))
            .groupBy("size", "window").agg(F.collect_set("item_id").alias("items")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold a benchmark window, by ``doc_id`` and ``text_hash``.

    ``spans`` lists the hit words as sorted, disjoint ``first`` and ``last``
    positions (from 0); ``items`` the sorted ids of all items with a window in
    the document.
    """
    windows = cut_lineage(benchmark_windows(benchmark, window_words), "windows")
    sizes = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()}
    keys = windows.select("*", F.xxhash64(F.split("window", " ")).alias("key"))
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("words"))
    places = words.select("*", F.explode(let(
        F.col("words"), lambda w: _places(w, sorted(sizes) or [window_words]))).alias("at")).select("*", "at.*")
    place = F.struct("first", "size", "window", "items").alias("place")
    if sum(sizes.values()) <= MAX_BROADCAST_WINDOWS:
        found = (places.join(F.broadcast(keys), "key").select("doc_id", "text_hash", "words", place)
                 .where(_stands(F.col("words"), F.col("place"))))
    else:
        # Only the documents with a hit are looked up again, once each, to compare the words.
        likely = (places.select("doc_id", "text_hash", "first", "key").join(keys, "key")
                  .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
                  .agg(F.collect_set(place).alias("places")))
        found = (words.join(likely, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")))
                 .select("doc_id", "text_hash", F.explode(let(F.col("words"), lambda w: F.filter(
                     "places", lambda p: _stands(w, p)))).alias("place")))
    hits = found.select("doc_id", "text_hash", F.col("place.first").alias("first"),
                        (F.col("place.first") + F.col("place.size") - 1).alias("last"), F.col("place.items").alias("items"))
    grouped = hits.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("places"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return grouped.select("doc_id", "text_hash", _merged(F.col("places")).alias("spans"), "items")


def _merged(places: Column) -> Column:
    """Sorted places with those that touch or overlap made one."""
    def add(spans: Column, place: Column) -> Column:
        end = F.element_at(spans, -1)
        return F.when((F.size(spans) > 0) & (place["first"] <= F.try_element_at(spans, F.lit(-1))["last"] + 1),
                      F.concat(F.slice(spans, 1, F.size(spans) - 1),
                               F.array(F.struct(end["first"].alias("first"),
                                                F.greatest(end["last"], place["last"]).alias("last"))))
                      ).otherwise(F.concat(spans, F.array(place)))

    return F.aggregate(places, F.slice(places, 1, 0), add)


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words``, ``spans`` and ``items`` of every row of ``docs``.

    ``spans`` and ``items`` are empty for clean documents. A null text has no
    words. Rows that repeat a ``doc_id`` are judged each by its own text. An
    empty benchmark marks nothing.
    """
    hits = benchmark_hits(docs, benchmark, window_words).withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    joined = rows.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    return joined.select("doc_id", "text_hash", "n_words", F.coalesce("spans", F.array()).alias("spans"),
                         F.coalesce("items", F.array()).alias("items"))


def hit_words(spans: Column) -> Column:
    """The number of words in ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def cut_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words of ``spans`` and what follows each of them up to the next word."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD}[^0-9A-Za-z\\x80-\\x{{10FFFF}}]*)"), F.lit(1))
    lead = F.regexp_extract(text, r"^[^0-9A-Za-z\x80-\x{10FFFF}]*", 0)
    left = F.filter(words, lambda _, i: ~F.exists(spans, lambda s: i.between(s["first"], s["last"])))
    return F.concat(lead, F.array_join(left, ""))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, whole: bool = True,
                     window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without benchmark passages, columns unchanged.

    ``whole`` drops every document with a hit; otherwise only the hit words go
    from its ``text``. Clean documents are returned as they are.
    """
    hits = (benchmark_hits(docs, benchmark, window_words)
            .select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), F.col("spans").alias("hit_spans")))
    same = docs["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs["text"]) == hits["hit_hash"])
    if whole:
        return docs.join(hits, same, "left_anti")
    cleaned = F.when(hits["hit_spans"].isNull(), docs["text"]).otherwise(cut_spans(docs["text"], hits["hit_spans"]))
    return docs.join(hits, same, "left").select(
        *[cleaned.alias(c) if c == "text" else docs[c] for c in docs.columns])


def benchmark_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document a benchmark covers, with a digest of the items found.

    ``items_sha256`` is the SHA-256 of the item ids, sorted as text and joined
    by commas; documents with equal digests hold the same items.
    """
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = hit_words(F.col("spans"))
    return mark_benchmark(docs, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
