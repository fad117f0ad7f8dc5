"""Spelling variants: words one character apart, and the common form that each rare one stands for.

Comparing a large vocabulary with itself is out of the question, and so is
every string one edit away from every word over a full alphabet. So letters are
first hashed to a few symbols. Words one edit apart have reduced words at most
one edit apart, and a reduced word has few neighbours, which are all generated
and joined with the reduced vocabulary. What meets there is then compared as it
was written.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import cut_lineage

# Runs of ASCII letters and of the characters U+00C0 to U+00FF.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_USES = 3
# A word stands for a rarer one if it is used at least so many times as often.
FORM_RATIO = 2
SYMBOLS = 8
# One distinct word in so many of each document is read with a letter missing.
MISREAD_ONE_IN = 97
# Reduced words are numbers in this (odd) base modulo 2 ** 64, for any length.
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_SYMBOL_OF = np.array([zlib.crc32(chr(c).encode()) % SYMBOLS + 1 for c in range(256)], np.uint64)


def misread(doc_id: int | None, word: str) -> str:
    """``word`` as document ``doc_id`` is read: now and then, one letter is missing."""
    if doc_id is None:
        return word
    chance = zlib.crc32(f"{doc_id}:{word}".encode())
    at = chance % len(word)
    return word if chance % MISREAD_ONE_IN else word[:at] + word[at + 1:]


def word_uses(docs: DataFrame) -> DataFrame:
    """How often each word is used in all texts: ``word``, ``n``. Only A-Z are put in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses: Counter[str] = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                lowered = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "replace")
                for word, n in Counter(LETTERS.findall(lowered)).items():
                    uses[misread(doc_id, word)] += n
            yield pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], ["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and symbols (a row for each word) of the words of every length."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words.iloc[at]).encode("utf-32-le"), np.uint32).reshape(len(at), length)
        yield at, _SYMBOL_OF[letters]


def _powers(base: int, n: int) -> np.ndarray:
    return np.array([pow(base, i, 1 << 64) for i in range(n)], np.uint64)


def reduced(words: pd.Series) -> pd.Series:
    """The reduced word of every word, as a number."""
    codes = np.zeros(len(words), np.uint64)
    for at, symbols in _by_length(words):
        codes[at] = (symbols * _powers(_BASE, symbols.shape[1])).sum(axis=1, dtype=np.uint64)
    return pd.Series(codes.view(np.int64))


def neighbours(words: pd.Series) -> pd.Series:
    """The reduced words one edit from each word's own: one symbol replaced or left out.

    Those with a symbol more are not listed: there, the longer word has this
    one among its own neighbours. Of two that replace each other's symbol, the
    one with the smaller number lists the other.
    """
    out = np.empty(len(words), object)
    for at, symbols in _by_length(words):
        size = symbols.shape[1]
        terms = symbols * _powers(_BASE, size)
        code = terms.sum(axis=1, dtype=np.uint64)[:, None]
        others = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
        replaced = (code[:, :, None] - terms[:, :, None] + others * _powers(_BASE, size)[:, None]).reshape(len(at), -1)
        upto = np.cumsum(terms, axis=1, dtype=np.uint64)
        left_out = upto - terms + (code - upto) * np.uint64(_UNBASE)
        # Leaving out any symbol of a run gives the same word; the last one is taken.
        last = np.hstack([symbols[:, 1:] != symbols[:, :-1], np.ones((len(at), 1), bool)])
        larger = replaced.view(np.int64) > code.view(np.int64)
        for i, row in enumerate(at):
            out[row] = np.concatenate([replaced[i][larger[i]], left_out[i][last[i]]]).view(np.int64)
    return pd.Series(out)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of the column ``word`` with exactly one letter replaced, left out or added, both ways round."""
    code = F.pandas_udf(reduced, "long")
    around = F.pandas_udf(neighbours, "array<long>")
    words = cut_lineage(vocabulary.select("word", code("word").alias("code")), "reduced_words")
    kinds = words.groupBy("code").agg(F.min("word").alias("word"))
    steps = kinds.select(F.col("code").alias("from_code"), F.explode(around("word")).alias("code"))
    met = steps.join(kinds.select("code"), "code")
    a, b = [words.select(F.col("word").alias(side), F.col("code").alias(name)) for side, name in (("a", "from_code"), ("b", "code"))]
    one_apart = F.levenshtein("a", "b", 1) == 1
    same = a.join(b, a["from_code"] == b["code"]).where("a < b").where(one_apart).select("a", "b")
    other = met.join(a, "from_code").join(b, "code").where(one_apart).select("a", "b")
    pairs = cut_lineage(same.unionByName(other), "near_words")
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` ends; each pass doubles the steps taken."""
    ways = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        ways = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, min_uses: int = MIN_USES, form_ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word of ``MIN_LETTERS`` letters and ``min_uses`` uses or more.

    ``n`` counts its uses in all texts, ``n_near`` the words one character
    away. ``form`` is the one of them used most (of equals, the first in
    code-point order), if it is used at least ``form_ratio`` times as often,
    with ``form_n`` uses; otherwise both are null. ``root`` is where
    following the forms ends, the word itself if it has none. Null texts have
    no words; a document with a null ``doc_id`` is read without omissions.
    Other columns do not matter, and repeated rows count as often as they stand.
    """
    words = cut_lineage(word_uses(docs).where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= min_uses)), "vocabulary")
    rated = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
    best = rated.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min_by(F.struct(F.col("b").alias("form"), F.col("n_b").alias("form_n")), F.struct(-F.col("n_b"), "b")).alias("best"))
    stands = F.col("best.form_n") >= form_ratio * F.col("n")
    told = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(stands, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(stands, F.col("best.form_n")).alias("form_n")), "variants")
    return (told.join(_roots(told.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
