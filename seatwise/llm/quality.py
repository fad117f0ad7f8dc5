"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Every rule compares one share of a text (symbols, capitals, repeats) with a
cutoff. The cutoffs of all rules form sets, ordered from loose to strict before
any label is seen. In each stratum the sets are tested in that order, on the
documents labelled good: an exact binomial test has to prove that the rules
together reject fewer of them than the allowed risk. Testing stops at the first
set that fails, and the last one that passed is used. In a fixed order a wrong
choice needs the first set that is truly too strict to pass, so each stratum
may use its whole share of the significance level for every test, and the
guarantee holds for all strata together.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.text import BLANKS, blank_separated, let
from seatwise.session import cut_lineage

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
# Good documents that all rules together may reject, and the chance to exceed that.
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
# For each rule its cutoff in every set, from loose to strict; a document is rejected above it.
CUTOFFS = {
    "symbol_share": (0.3, 0.2, 0.1, 0.05, 0.02),
    "exclamation_share": (0.75, 0.5, 0.35, 0.25, 0.1),
    "capital_share": (0.9, 0.7, 0.5, 0.35, 0.2),
    "repeat_share": (0.45, 0.4, 0.3, 0.2, 0.1),
    "dup_line_share": (0.75, 0.5, 0.35, 0.25, 0.1),
}


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the list."""
    def counted(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, j: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW_WORDS))))
        return F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap)

    def repeated(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda o: F.transform(F.filter(o, lambda x, j: (
            x["h"].eqNullSafe(F.get(o, j + 1)["h"])
            | F.when(j > 0, x["h"] == F.get(o, j - 1)["h"]).otherwise(False))), lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(F.sort_array(starts), counted))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(let(windows, repeated))


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with counts over the whole text of every row.

    ``n_words`` blank-separated words, ``word_chars`` their characters,
    ``n_symbols``, ``n_exclamations``, ``n_capitals``, ``n_lines`` lines with a
    word, ``n_dup_lines`` those equal to an earlier line, ``n_repeat_words``
    words in repeated three-word windows (windows are compared by a 64-bit
    hash). All are 0 for a null text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = let(blank_separated(text), lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeats")))
    parts = docs.select("*", words.alias("_w"), let(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dups"))).alias("_l"))
    return parts.withColumns({
        "n_words": F.col("_w.n").cast("long"), "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": without(SYMBOLS).cast("long"), "n_exclamations": without("!").cast("long"),
        "n_capitals": without(string.ascii_uppercase).cast("long"), "n_lines": F.col("_l.n").cast("long"),
        "n_dup_lines": F.col("_l.dups").cast("long"), "n_repeat_words": F.col("_w.repeats").cast("long"),
    }).drop("_w", "_l", "text")


def _shares() -> dict[str, Column]:
    of = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"symbol_share": of("n_symbols", "word_chars"), "exclamation_share": of("n_exclamations", "n_words"),
            "capital_share": of("n_capitals", "word_chars"), "repeat_share": of("n_repeat_words", "n_words"),
            "dup_line_share": of("n_dup_lines", "n_lines")}


def _rejected(cutoff, rules) -> Column:
    """Whether one of the ``rules`` has a share above ``cutoff(rule)``; a null cutoff rejects nothing."""
    shares = _shares()
    return reduce(or_, [F.coalesce(shares[rule] > cutoff(rule), F.lit(False)) for rule in rules])


def binomial_tail(hits: Column, total: Column, rate: float) -> Column:
    """The chance of at most ``hits`` in ``total`` draws at ``rate``; 1 if ``hits`` is not below the mean.

    The terms follow from each other and are kept as logarithms, so that large
    totals do not underflow.
    """
    step = lambda acc, i: F.struct(
        (acc["log"] + F.log(F.greatest(total - i, F.lit(1)) / (i + 1)) + F.log(F.lit(rate / (1 - rate)))).alias("log"),
        (acc["sum"] + F.exp(acc["log"])).alias("sum"))
    start = F.struct((total * F.log(F.lit(1 - rate))).alias("log"), F.lit(0.0).alias("sum"))
    tail = F.aggregate(F.sequence(F.lit(0).cast("long"), hits), start, step, lambda acc: acc["sum"])
    return F.when(hits < total * rate, tail).otherwise(1.0)


def choose_cutoffs(labelled: DataFrame, cutoffs: dict[str, tuple[float, ...]] | None = None,
                   max_false_rejection: float = MAX_FALSE_REJECTION, error_level: float = ERROR_LEVEL) -> DataFrame:
    """The strictest proven set of cutoffs per stratum: ``stratum``, ``cutoffs`` (by rule).

    ``labelled`` has ``stratum``, the columns of :func:`text_counts` and
    ``good`` (boolean; null or false rows do not matter). ``cutoffs`` lists as
    many values for each rule, none stricter than the next. A stratum in which
    not even the loosest set is proven has null and loses nothing; with the
    default risk some 200 good documents prove a set that rejects none of them.
    """
    cutoffs = cutoffs or CUTOFFS
    sets = [dict(zip(cutoffs, values)) for values in zip(*cutoffs.values(), strict=True)]
    lost = F.array(*[F.count_if(_rejected(lambda rule, s=s: F.lit(s[rule]), s)) for s in sets])
    counts = cut_lineage(labelled.where("good").groupBy("stratum").agg(F.count("*").alias("n"), lost.alias("lost")), "cutoffs")
    level = error_level / max(1, counts.count())
    # A stricter set loses no fewer documents, so those that pass are the first ones.
    passed = [F.when(binomial_tail(F.col("lost")[i], F.col("n"), max_false_rejection) <= level,
                     F.create_map(*[F.lit(x) for item in s.items() for x in item])) for i, s in enumerate(sets)]
    return counts.select("stratum", F.coalesce(*reversed(passed)).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text`` and the stratum column).

    ``base_failed`` holds for texts that are too short or mostly repeats;
    ``kept`` for all others that no rule rejects in their stratum. ``labels``
    has ``doc_id`` and ``quality`` (1 for good). Labelled documents that fail
    the base check or repeat a text already counted are left out of the test,
    since it assumes independent draws. Null strata form a stratum; a stratum
    with few or no labels loses nothing beyond the base check.
    """
    counted = cut_lineage(text_counts(docs.select(
        "doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.xxhash64("text").alias("text_hash"))), "text_counts")
    counted = counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    good = labels.where("quality = 1").select("doc_id").distinct()
    labelled = (counted.where("not base_failed").join(good, "doc_id", "left_semi")
                .dropDuplicates(["stratum", "text_hash"]).withColumn("good", F.lit(True)))
    chosen = cut_lineage(choose_cutoffs(labelled), "cutoffs")
    rejected = _rejected(lambda rule: F.col("cutoffs")[rule], CUTOFFS)
    return (counted.join(chosen, "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
