"""SimHash fingerprints and groups against a plain all-pairs version."""

import random
import re

import numpy as np
import xxhash
from corpus import documents, odd_texts, sentence

from seatwise.llm import simhash
from seatwise.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


def test_groups_of_texts(spark):
    rng = random.Random(5)
    base = sentence(rng, 3000)
    texts = odd_texts() + [base] * 3 + [base.replace("river", "rivers", k) for k in (1, 2, 3)]
    prints = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(spark, texts, clashing=True)).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints)))}


def test_links_of_crowded_blocks_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 32)
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = random.Random(2)
    prints = {0, (1 << 64) - 1}
    while len(prints) < 900:
        seed = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 4, 30])):
            prints.add(seed)
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    groups = {}
    for s, g in zip(signed, plain_groups(prints)):
        groups.setdefault(g, set()).add(roots.get(s, s))
    assert all(len(found) == 1 for found in groups.values())
    assert len(set().union(*groups.values())) == len(groups)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (300, 301), (301, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {301: 300}


def test_empty_table_and_null_id(spark):
    docs = documents(spark, ["same words here", "same words here"])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    nulled = docs.selectExpr("nullif(doc_id, 0) as doc_id", "text")
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(nulled).collect()} == {(None, 1), (1, 1)}
