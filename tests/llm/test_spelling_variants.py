"""Spelling variants against a plain comparison of every word with every other."""

import random
import re
import zlib
from collections import Counter

from corpus import documents, odd_texts

from seatwise.llm import spelling


def plain_uses(texts, ids=None):
    uses = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            if h % 97 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            uses[word] += 1
    return {w: n for w, n in uses.items() if len(w) >= 5 and n >= 3}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(uses):
    rows = {}
    for w, n in uses.items():
        near = [o for o in uses if one_edit(w, o)]
        best = min(near, key=lambda o: (-uses[o], o), default=None)
        form = best if best and uses[best] >= 2 * n else None
        rows[w] = (form, n, len(near), uses.get(form))
    out = {}
    for w, (form, *rest) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        out[w] = (form, root, *rest)
    return out


def misspelt(rng, word):
    at = rng.randrange(len(word) + 1)
    return word[:at] + rng.choice(["", rng.choice("aeéÿßz")]) + word[at + rng.choice([0, 1]):]


def test_variants_of_made_up_words(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgéü") for _ in range(rng.choice([4, 5, 6, 9, 30]))) for _ in range(12)] + ["aaaaaa", "aaaaa", "ababababab"]
    chain = ["letters", "lettters", "letttters", "lettttters"]
    texts = []
    for _ in range(500):
        line = []
        for word in rng.choices(words, k=15):
            line.append(rng.choice([word, word, word.upper(), misspelt(rng, word)]))
        texts.append(" ".join(line))
    texts += [" ".join([word] * (3 * 4 ** k)) for k, word in enumerate(reversed(chain))]
    uses = plain_uses(odd_texts() + texts)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
           for r in spelling.spelling_variants(documents(spark, odd_texts() + texts, clashing=True)).collect()}
    want = plain_variants(uses)
    assert got == want
    assert want["lettttters"][:2] == ("letttters", "letters")
    assert sum(form is not None for form, *_ in want.values()) > 50


def test_no_words_and_null_ids(spark):
    docs = documents(spark, [None, "", "a few words", "!!"])
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    nulled = documents(spark, ["lonely lonely lonely lonel"] * 4).selectExpr("cast(null as bigint) as doc_id", "text")
    assert sorted(tuple(r) for r in spelling.spelling_variants(nulled).collect()) == [
        ("lonel", "lonely", "lonely", 4, 1, 12), ("lonely", None, "lonely", 12, 1, None)]
