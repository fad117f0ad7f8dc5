"""Small made-up corpora for the text operators: odd rows, copies, ties and long texts."""

from __future__ import annotations

import random

WORDS = "river Stone light 7 walk GREEN über ring day paper 12.5 cloud—bank tea".split()
# Columns that operators might use for their own purposes.
CLASHING = ("hit_id", "hit_spans", "drop_id", "drop_lines", "fingerprint", "text_hash", "words", "label", "stratum", "row", "kept", "Line")


def sentence(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", ", ", "\t"]) for _ in range(n))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Null, empty, blank, symbol-only, repeated, very long and plain texts (all made up)."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.choice([1, 2, 3, 9, 10, 11, 40, 80])) for _ in range(60)]
    return [None, "", " \n\t ", "!!! $$ ##", "one", "a a a a a a", "\x00 nul \x0b tab", plain[0], plain[0],
            "same line\nsame line\n\nsame line ", "x" * 30_000, sentence(rng, 20_000), "日本語 の 文 です", *plain]


def documents(spark, texts, langs=None, clashing: bool = False):
    """``doc_id`` from 0, ``text``, ``lang``, ``source`` and ``n_chars``, in several partitions."""
    rows = [(i, t, langs[i] if langs else None, "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    if clashing:
        df = df.selectExpr("*", *[f"cast(doc_id as string) as `{c}`" for c in CLASHING])
    return df
