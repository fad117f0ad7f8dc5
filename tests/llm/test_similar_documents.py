"""Groups of similar documents against a plain all-pairs version."""

import random
import re

import pytest
from corpus import documents, odd_texts, sentence

from seatwise.llm import jaccard


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(sets, percent=90):
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(sets))]


def words(rng, n, kinds):
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def families(rng):
    """Made-up texts: copies with a few other words, around a common original or one after the other."""
    texts = []
    for size in (12, 40, 90, 300):
        for changes in (1, 2, 4, 8):
            base = words(rng, size, 5000)
            texts.append(" ".join(base))
            for i in range(12):
                copy = list(base if i % 2 else texts[-1].split())
                for _ in range(rng.randint(1, changes)):
                    copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
                texts.append(" ".join(copy[rng.choice([0, 0, 1]):]))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [90, 70])
def test_groups_of_texts(spark, percent):
    rng = random.Random(percent)
    few = [" ".join(words(rng, rng.choice([1, 2, 3, 4, 12]), 3)) for _ in range(60)]
    long = sentence(rng, 3000)
    texts = odd_texts() + families(rng) + few + [long, long + " end", long.replace("\n", " ")]
    sets = [plain_set(t) for t in texts]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard.similar_documents(documents(spark, texts, clashing=True), percent).collect()}
    want = {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, plain_groups(sets, percent)))}
    assert got == want
    assert len({g for _, g in want.values()}) < len(texts) - 60


def test_shared_passage_alone_links_nothing(spark):
    rng = random.Random(3)
    passage = words(rng, 60, 900)
    texts = [" ".join(words(rng, 30, 10**6) + passage + words(rng, 30, 10**6)) for _ in range(80)]
    assert all(r.doc_id == r.component_id for r in jaccard.similar_documents(documents(spark, texts)).collect())


def test_empty_table_null_ids_and_repeated_rows(spark):
    docs = documents(spark, ["same few words here", "same few words here", None, "other"])
    assert jaccard.similar_documents(docs.limit(0)).count() == 0
    nulled = docs.selectExpr("nullif(nullif(doc_id, 0), 3) as doc_id", "text")
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in jaccard.similar_documents(nulled.union(nulled)).collect())
    assert got == [("1", 2, 1)] * 2 + [("2", 0, 2)] * 2 + [("None", 1, None)] * 2 + [("None", 2, 1)] * 2


def test_texts_nobody_asks_for_are_left_where_they_lie(spark):
    rows = spark.range(20000).selectExpr("id", "xxhash64(id) as row_key")
    likely = jaccard._with_likely_keys(rows, rows.where("id % 10 = 3").select("row_key"), "row_key")
    found = {r.id for r in likely.collect()}
    assert found >= set(range(3, 20000, 10)) and len(found) < 2100
    plan = likely._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
