"""Text counts against a plain Python version, and cutoffs against exact binomial sums."""

import math
import random
import re
from collections import Counter

from corpus import documents, odd_texts
from pyspark.sql import functions as F

from seatwise.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def test_counts_and_base_check_of_whole_texts(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge_quality(docs, none).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r, want = rows[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)  # nothing is proven without labels


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100), (1, 3000), (5, 2000), (40, 9000), (30, 100)]
    df = spark.createDataFrame(cases, "hits long, total long")
    got = df.withColumn("p", quality.binomial_tail(F.col("hits"), F.col("total"), 0.01)).collect()
    for r in got:
        exact = sum(math.comb(r.total, k) * 0.01 ** k * 0.99 ** (r.total - k) for k in range(r.hits + 1))
        assert r.p == 1.0 if r.hits >= 0.01 * r.total else math.isclose(r.p, exact, rel_tol=1e-9)


def test_only_strata_with_proven_cutoffs_lose_documents(spark):
    # Stratum a has enough clean documents to prove a low cutoff, b too few for any.
    texts = [" ".join(f"word{i}x{k}" for k in range(60)) for i in range(4000)]
    texts += [" ".join(f"w{i}*{k}####" for k in range(60)) for i in range(20)]
    langs = ["a"] * 3900 + ["b"] * 100 + ["a"] * 10 + ["b"] * 10
    docs = documents(spark, texts, langs)
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 4000, 1).otherwise(0).alias("quality"))
    rows = quality.judge_quality(docs, labels).where("not base_failed").collect()
    lost = {r.doc_id for r in rows if not r.kept}
    assert lost == set(range(4000, 4010))


def shares_table(spark, rows):
    """Counts of texts of 100 one-letter words, of which ``n_symbols`` are symbols: ``stratum``, ``n_symbols``, ``good``."""
    zeros = [f"0L as {c}" for c in ("n_exclamations", "n_capitals", "n_repeat_words", "n_dup_lines")]
    return spark.createDataFrame(rows, "stratum string, n_symbols long, good boolean").selectExpr(
        "*", "100L as n_words", "100L as word_chars", "1L as n_lines", *zeros)


def plain_choice(lost_shares, cutoffs, risk, level):
    """Go through the cutoffs in order and stop at the first that is not proven."""
    best, n = None, len(lost_shares)
    for cutoff in cutoffs:
        lost = sum(share > cutoff for share in lost_shares)
        if sum(math.comb(n, k) * risk ** k * (1 - risk) ** (n - k) for k in range(lost + 1)) > level:
            break
        best = cutoff
    return best


def test_choice_equals_a_plain_walk_through_the_sets(spark):
    rng = random.Random(3)
    strata = {f"s{i}": [rng.choice([0] * 60 * (i + 1) + [3, 6, 15, 25, 40]) for _ in range(rng.choice([150, 230, 400, 900]))]
              for i in range(12)}
    rows = [(s, n, True) for s, values in strata.items() for n in values] + [("s0", 90, False), ("s1", 90, None)]
    got = {r.stratum: r.cutoffs and r.cutoffs["symbol_share"] for r in quality.choose_cutoffs(shares_table(spark, rows)).collect()}
    want = {s: plain_choice([n / 100 for n in values], quality.CUTOFFS["symbol_share"], 0.02, 0.05 / 12) for s, values in strata.items()}
    assert got == want and None in got.values() and len(set(got.values())) > 2


def test_wrong_choices_stay_rare(spark):
    # In every stratum the set with cutoff 0.1 truly loses 2.5 % of good documents, looser ones 1 %.
    rng = random.Random(5)
    rows = [(str(s), 40 if x < 0.01 else 15 if x < 0.025 else 0, True) for s in range(300) for x in (rng.random() for _ in range(300))]
    table = shares_table(spark, rows)
    # Strata are tested apart here, so each may err with the full level.
    chosen = quality.choose_cutoffs(table, error_level=0.05 * 300).collect()
    wrong = sum(r.cutoffs is not None and r.cutoffs["symbol_share"] <= 0.1 for r in chosen)
    assert wrong <= 0.05 * 300 and any(r.cutoffs for r in chosen)


def test_some_two_hundred_good_documents_prove_a_set(spark):
    rows = [(s, 0, True) for s in "abcd" for _ in range(220)] + [("e", 0, False)]
    got = quality.choose_cutoffs(shares_table(spark, rows)).collect()
    assert {r.stratum: r.cutoffs["symbol_share"] for r in got} == dict.fromkeys("abcd", 0.02)


def test_labels_with_nulls_and_repeats_and_an_empty_table(spark):
    docs = documents(spark, odd_texts(), clashing=True)
    labels = spark.createDataFrame([(None, 1), (3, None), (14, 1), (14, 1), (999, 1)], "doc_id long, quality int")
    assert quality.judge_quality(docs, labels).count() == docs.count()
    assert quality.judge_quality(docs.limit(0), labels).count() == 0
