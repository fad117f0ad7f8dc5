"""Counts after edits equal a fresh count of the whole edited text."""

import random

from corpus import documents, odd_texts
from pyspark.sql import functions as F

from seatwise.llm import counts
from seatwise.llm.tokens import default_ranks, encoder
from seatwise.session import cut_lineage


def fresh(text):
    return len(encoder(default_ranks()).encode_ordinary(text or ""))


def test_random_edits_on_odd_texts():
    rng = random.Random(4)
    parts = ["", " ", "\n", "  \n ", "x", "don't", "'s", "12 3", "longer passage of text " * 30, "é", "a" * 700, "\t\n"]
    for text in odd_texts():
        text = text or ""
        tree = counts.TokenTree.of(text, default_ranks())
        assert tree.total == fresh(text)
        for _ in range(12):
            start, removed, inserted = rng.randint(0, len(text) + 2), rng.choice([0, 1, 5, 300, 9000]), rng.choice(parts)
            want = text[:start] + inserted + text[start + removed:]
            text = tree.edit(text, start, removed, inserted)
            assert text == want and tree.total == fresh(text)


def test_small_edit_encodes_a_small_part():
    text = "plain words in a row " * 20_000
    tree = counts.TokenTree.of(text, default_ranks())
    tree.encoded_chars = 0
    tree.edit(text, 200_000, 3, "new")
    assert tree.encoded_chars < 2_000


def test_edits_stay_cheap_after_many_at_one_place():
    text = "plain words in a row " * 2_000
    tree = counts.TokenTree.of(text, default_ranks())
    for i in range(400):
        text = tree.edit(text, 20_000, 0, f" inserted passage number {i} of many" * 7)
    for start, removed in ((20_000, 1), (30_000, 1), (len(text) - 5, 1), (15_000, 50_000), (15_000, 1)):
        tree.encoded_chars = 0
        text = tree.edit(text, start, removed, "y")
        assert tree.encoded_chars < 2_000 and tree.total == fresh(text)
    while text:
        text = tree.edit(text, len(text) // 3, 997, "")
    assert tree.total == 0 and tree.edit("", 0, 0, "new text") == "new text" and tree.total == fresh("new text")


def test_kept_trees_take_the_next_edits(spark):
    texts = [*odd_texts(), "words to be changed again " * 400]
    docs = documents(spark, texts).withColumn("n_tokens", F.lit("taken"))
    docs = docs.union(docs.where("doc_id = 1")).union(docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")))
    kept = counts.with_token_tree(docs)
    for turn in range(3):
        kept = cut_lineage(kept, "counted")
        edits = docs.select("doc_id", F.lit(0).alias("nth"), F.lit(7 * turn).alias("start"), F.lit(turn).alias("removed"), F.lit("new ").alias("inserted"))
        kept = counts.recount(counts.attach_edits(kept, edits.distinct()))
        texts = [(t or "")[:7 * turn] + "new " + (t or "")[8 * turn:] for t in texts]
    rows = kept.collect()
    assert len(rows) == len(texts) + 2 and kept.columns.count("n_tokens") == 1
    for r in rows:
        assert r.n_tokens == fresh(r.text) and (r.doc_id is None or r.text == texts[r.doc_id])
    assert max(r.encoded_chars for r in rows if r.doc_id == len(texts) - 1) < 2_000


def test_table_of_edits(spark):
    texts = odd_texts()
    docs = counts.with_token_tree(documents(spark, texts, clashing=True))
    edits = spark.createDataFrame([(i % 80, i // 80, i, i % 7, None if i % 5 == 0 else f" e{i}") for i in range(160)],
                                  "doc_id long, nth long, start long, removed long, inserted string")
    rows = counts.recount(counts.attach_edits(docs, edits)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.n_tokens_before == fresh(text)
        for i in range(160):
            if i % 80 == r.doc_id:
                text = text[:i] + ("" if i % 5 == 0 else f" e{i}") + text[i + i % 7:]
        assert r.text == text and r.n_tokens == fresh(text)
    assert counts.recount(docs.limit(0).withColumn("edits", F.array().cast(f"array<{counts.EDIT}>"))).count() == 0
