"""Every token id lands in exactly one place, and little room is wasted."""

import os
import random
import zlib

import numpy as np
from corpus import documents, odd_texts
from tokenizers import Tokenizer

from seatwise.llm import packing


def test_round_trip_through_the_sequences(spark):
    texts = odd_texts() + ["a <|endoftext|> b", "tab\t\t  x\u00a0y \u3000z\n\n\n  q", "don't I'LL we'Ve", "e\u0301 \U0001f600\u200d\U0001f4bb"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    rows = packing.pack_documents(documents(spark, texts, clashing=True)).collect()
    docs, used = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(docs.setdefault(r.doc_id, [])) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert r.doc_tokens == len(want[r.doc_id])
        docs[r.doc_id] += r.ids
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert docs == dict(enumerate(want))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(used) <= sum(map(len, want)) / 2048 + 2


def test_patterns_use_every_piece_once_and_fill_the_packs():
    rng = random.Random(3)
    histogram = {}
    for _ in range(20_000):
        length = min(2048, 1 + int(rng.expovariate(1 / 400)))
        histogram[length] = histogram.get(length, 0) + 1
    packs = packing.pack_lengths(histogram, 2048)
    placed = {}
    for count, pattern in packs:
        assert sum(n * k for n, k in pattern) <= 2048
        for n, k in pattern:
            placed[n] = placed.get(n, 0) + count * k
    assert placed == histogram
    total = sum(n * k for n, k in histogram.items())
    assert sum(count for count, _ in packs) <= total / 2048 * 1.02 + 1


def test_many_equal_lengths_and_an_empty_table(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANK_ROWS", 16)
    docs = documents(spark, ["same text"] * 500)
    rows = packing.pack_documents(docs, keep_ids=False).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 500 == len({r.doc_id for r in rows})
    assert packing.pack_documents(docs.limit(0)).count() == 0
