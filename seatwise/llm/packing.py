"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; what remains is packed by its
length alone. The histogram of lengths, at most one entry per possible length,
is packed in a moment wherever it is held: lengths go in longest first, each
into the emptiest packs it fits, by whole counts. The resulting patterns are
joined back to the pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from seatwise.llm.tokens import default_ranks, encode
from seatwise.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 1
# Pieces of equal length that are ranked together in one task.
RANK_ROWS = 2000
PIECES_PER_BATCH = 2000

PIECE = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("task", T.IntegerType()), T.StructField("nth", T.LongType())])


def token_pieces(docs: DataFrame, ranks_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """The documents' token ids, each document ended by ``end_id``, in pieces of a sequence at most.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens`` (ids of the whole document), ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers) and ``ids``, which is
    null without ``keep_ids``. ``task`` and ``nth`` number the rows. A null or
    empty text is a piece of the end id alone. Repeated rows stay.
    """
    ranks = ranks_path or default_ranks()
    names = [f.name for f in PIECE]
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32())),
                        ("task", pa.int32()), ("nth", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nth, rows = TaskContext.get().partitionId(), 0, []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "", ranks)
                total = len(ids) + 1
                for start in range(0, total, sequence_tokens):
                    part = ids[start:start + sequence_tokens].tolist()
                    if start + sequence_tokens >= total:
                        part.append(end_id)
                    part = pa.array(part, pa.int32())
                    rows.append((doc_id, start, len(part), total, zlib.crc32(part.buffers()[1][:4 * len(part)]),
                                 part if keep_ids else None, task, nth))
                    nth += 1
                    if len(rows) == PIECES_PER_BATCH:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], names)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def pack_lengths(histogram: dict[int, int], room: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packs for ``histogram[length]`` pieces of each length: ``(packs, [(length, pieces), ...])``.

    Each entry is a pattern and the number of packs that follow it. Lengths
    are placed longest first, one piece into each of the emptiest packs it
    fits; pieces that fit none fill new packs.
    """
    packs: list[tuple[int, int, tuple[tuple[int, int], ...]]] = []  # (-free, packs, pattern)
    for length in sorted(histogram, reverse=True):
        left, filled = histogram[length], []
        while left and packs and -packs[0][0] >= length:
            free, count, pattern = heapq.heappop(packs)
            take = min(left, count)
            left -= take
            if take < count:
                heapq.heappush(packs, (free, count - take, pattern))
            again = pattern[-1][0] == length
            new = (*pattern[:-1], (length, pattern[-1][1] + 1)) if again else (*pattern, (length, 1))
            heapq.heappush(packs, (free + length, take, new))
        each = room // length
        for count, pieces in ((left // each, each), (1, left % each)):
            if count and pieces:
                heapq.heappush(packs, (length * pieces - room, count, ((length, pieces),)))
    return [(count, list(pattern)) for _, count, pattern in packs]


def _slots(spark: SparkSession, histogram: dict[int, int], room: int) -> DataFrame:
    """Where pieces of each length go, by their rank among pieces of that length."""
    ranked, sequence, rows = dict.fromkeys(histogram, 0), 0, []
    for count, pattern in pack_lengths(histogram, room):
        offset = 0
        for length, pieces in pattern:
            first = ranked[length]
            ranked[length] += count * pieces
            rows.append((length, first, ranked[length], pieces, offset, sequence))
            offset += length * pieces
        sequence += count
    return spark.createDataFrame(rows, "length long, first long, after long, pieces long, at long, sequence long")


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in a sequence.

    ``pieces`` comes from :func:`token_pieces`, written once: ``length`` is 1
    to ``sequence_tokens`` and (``task``, ``nth``) is unique. The pieces of a
    sequence follow each other from offset 0 without a gap; only its end is
    padded. An empty table stays empty.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = spark.createDataFrame([(n, -(-c // RANK_ROWS)) for n, c in histogram.items()], "length long, groups long")
    dealt = (pieces.join(F.broadcast(groups), "length")
             .withColumn("group", F.pmod(F.col("nth") + F.col("task"), "groups")).drop("groups"))
    before = (dealt.groupBy("length", "group").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count"))
              .drop("count"))
    order = Window.partitionBy("length", "group").orderBy("task", "nth")
    ranked = (dealt.withColumn("rank", F.row_number().over(order) - 1).join(before, ["length", "group"])
              .withColumn("rank", F.col("rank") + F.col("before")).drop("group", "before"))
    slots = _slots(spark, histogram, sequence_tokens).withColumnRenamed("length", "slot_length")
    turn = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                        & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("after")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(turn / F.col("pieces")))
            .withColumn("offset", F.col("at") + turn % F.col("pieces") * F.col("length"))
            .select(*[c for c in pieces.columns if c not in ("task", "nth")], "sequence_id", "offset"))


def pack_documents(docs: DataFrame, ranks_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                   keep_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack all of it; see :func:`token_pieces` and :func:`pack`."""
    pieces = token_pieces(docs, ranks_path, sequence_tokens, keep_ids=keep_ids)
    packed = pack(cut_lineage(pieces if keep_ids else pieces.drop("ids"), "pieces"), sequence_tokens)
    return packed
