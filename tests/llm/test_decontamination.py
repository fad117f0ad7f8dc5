"""Benchmark windows in documents against a plain Python search."""

import hashlib
import re

import pytest
from corpus import CLASHING, documents, odd_texts
from pyspark.sql import functions as F

from seatwise.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(10, len(w))
        wanted = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in wanted:
                hit |= set(range(i, i + size))
                found.add(item)
    ids = ",".join(sorted(map(str, found)))
    return len(own), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def case(spark):
    texts = odd_texts()
    long = words(texts[11])
    items = [(1, " ".join(long[500:530])), (2, " ".join(long[505:516]).upper()), (10, "A a,a! a"), (3, None), (4, ""),
             (5, "one"), (6, " ".join(words(texts[-1])[:12])), (7, "no such words anywhere in this corpus of mine at all")]
    texts += [f"before it {' '.join(long[500:512])}, and After it.", " ".join(long[:3])]
    return texts, items, spark.createDataFrame(items, "item_id long, text string")


def test_report_equals_plain_search(spark, case):
    texts, items, benchmark = case
    got = {r.doc_id: tuple(r)[1:] for r in decontaminate.benchmark_report(documents(spark, texts), benchmark).collect()}
    assert got == {i: search(t, items) for i, t in enumerate(texts)}


def test_shuffled_join_gives_the_same(spark, case, monkeypatch):
    texts, items, benchmark = case
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_WINDOWS", 0)
    got = {r.doc_id: r.n_hit for r in decontaminate.benchmark_report(documents(spark, texts), benchmark).collect()}
    assert got == {i: search(t, items)[1] for i, t in enumerate(texts)}


def test_removal_of_documents_and_of_spans(spark, case):
    texts, items, benchmark = case
    docs = documents(spark, texts, clashing=True)
    clean = {i for i, t in enumerate(texts) if not search(t, items)[4]}
    kept = decontaminate.remove_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == clean
    cut = decontaminate.remove_benchmark(docs, benchmark, whole=False)
    assert cut.columns == docs.columns
    rows = {r.doc_id: r for r in cut.collect()}
    assert all(rows[i].text == texts[i] for i in clean)
    assert rows[len(texts) - 2].text == "before it and After it."
    for i, t in enumerate(texts):
        assert len(words(rows[i].text)) == search(t, items)[0] - search(t, items)[1]
        assert all(rows[i][c] == str(i) for c in CLASHING)


def test_empty_tables(spark, case):
    texts, _, benchmark = case
    docs = documents(spark, texts)
    assert decontaminate.benchmark_report(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontaminate.benchmark_report(docs.limit(0), benchmark).count() == 0
    assert decontaminate.remove_benchmark(docs, benchmark.limit(0)).where(F.lit(True)).count() == len(texts)
