"""Language identification by the nearest centroid of character n-gram vectors.

A text becomes a TF-IDF vector of its byte trigrams, hashed into a fixed
number of buckets and scaled to length one. Each language keeps a few
centroids, found by clustering its training texts, so that one language may
have several kinds of text. A text gets the language of the centroid with the
largest cosine; one that is far from every centroid is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
CENTROIDS = 4
# Training texts per language, chosen by hash; the fit sees no more than these.
SAMPLE_ROWS = 1000
# A text is rejected below this part of the least cosine that all but one in a
# thousand training texts of the language reach.
REJECT_SHARE = 1 / 3
UNKNOWN = "und"
CLUSTER_PASSES = 12
CHUNK_BYTES = 1 << 20

# Every ASCII character but the letters becomes a blank.
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket's trigrams occur in the words of the whole text, letter case ignored."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS_ONLY).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data) - 2, CHUNK_BYTES):
        part = data[at:at + CHUNK_BYTES + 2].astype(np.uint32)
        codes = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(codes >> 20, minlength=BUCKETS)
    return counts


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Centroids of unit length, the language of each, and the least cosine each accepts."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weights = np.log1p(counts) * self.idf
        return weights / max(np.linalg.norm(weights), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its centroid (0 to 1), and whether the text is rejected."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ self.vector(trigram_counts(text))
        best = int(cosines.argmax())
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], score, bool(score < self.least[best])


def _clusters(vectors: np.ndarray, wanted: int) -> np.ndarray:
    """Unit centroids of the rows by spherical k-means from far-apart starts."""
    chosen = [vectors.mean(axis=0)]
    chosen[0] /= max(np.linalg.norm(chosen[0]), 1e-12)
    nearest = vectors @ chosen[0]
    while len(chosen) < min(wanted, len(vectors)):
        chosen.append(vectors[nearest.argmin()])
        nearest = np.maximum(nearest, vectors @ chosen[-1])
    centroids = np.array(chosen)
    for _ in range(CLUSTER_PASSES):
        own = (vectors @ centroids.T).argmax(axis=1)
        for i in range(len(centroids)):
            if (own == i).any():
                mean = vectors[own == i].mean(axis=0)
                centroids[i] = mean / max(np.linalg.norm(mean), 1e-12)
    return centroids


def fit_languages(docs: DataFrame, centroids: int = CENTROIDS, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of the languages in ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows whose ``lang`` is null or whose text has no letter teach nothing.
    About ``sample_rows`` texts of each language are used, all of them if
    there are fewer. Without any training text the model rejects everything.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), sample_rows / F.count("*")).alias("share"))

    @F.pandas_udf("struct<buckets:binary,counts:binary>")
    def sparse(texts: pd.Series) -> pd.DataFrame:
        rows = [trigram_counts(t) for t in texts]
        return pd.DataFrame({"buckets": [np.flatnonzero(r).astype("<u2").tobytes() for r in rows],
                             "counts": [r[r > 0].astype("<u4").tobytes() for r in rows]})

    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    sample = (known.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
              .select("lang", sparse("text").alias("v")).select("lang", "v.*").collect())
    counts = np.zeros((len(sample), BUCKETS), np.float32)
    for row, into in zip(sample, counts):
        into[np.frombuffer(row.buckets, "<u2")] = np.frombuffer(row.counts, "<u4")
    idf = np.log((1 + len(sample)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0), idf)
    if not sample:
        return model
    vectors = np.log1p(counts) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    langs, found = np.array([r.lang for r in sample]), []
    for lang in sorted({r.lang for r in sample}):
        own = vectors[langs == lang]
        centres = _clusters(own, centroids)
        least = np.quantile((own @ centres.T).max(axis=1), 0.001) * REJECT_SHARE
        found += [(lang, centre, least) for centre in centres]
    model.languages = [f[0] for f in found]
    model.centroids = np.array([f[1] for f in found])
    model.least = np.array([f[2] for f in found])
    return model


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for a text column.

    Null texts and texts without a letter are ``und``, score 0, rejected.
    """
    @F.pandas_udf("struct<lang:string,score:double,rejected:boolean>")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "rejected"])

    return of(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``rejected`` of every row of ``docs``.

    The model learns from the rows that are not held out; repeated rows count
    as often as they occur, and a null ``doc_id`` is never held out.
    """
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predict_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")
