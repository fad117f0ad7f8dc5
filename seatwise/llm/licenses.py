"""Finding license notices in documents.

Two kinds of evidence are combined: fixed phrases, wherever their words stand
in a row, and an exact set-similarity join of text blocks with notice
templates. A block is a run of words a little longer than the template,
wherever it stands, so a notice may be wrapped, but words that are spread over
a long line are no notice. A block matches a template if it holds at least a
given share of the template's distinct words.
Words are ordered by their document frequency, rarest first; since a match must
share one of the first few words of that order, documents are joined on those
only, and position bounds the overlap that is still possible before it is
counted. Only the documents left are cut into blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.text import let, plain_words

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Notices by label, as plain words.
TEMPLATES = {
    "mit": "released under the mit license",
    "apache": "licensed under the apache license version 2 0",
    "gpl": "licensed under the gnu general public license version 3",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "all-rights-reserved": "all rights reserved",
    "mit-terms": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "bsd-terms": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "apache-terms": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
}
CONTAINMENT = 0.9
# Length of a run of words as a multiple of the template's, for words put in between.
RUN_LENGTH = 1.25


def phrase_starts(words: Column, phrases: dict[str, str]) -> Column:
    """Sorted ``at`` (first word's position) and ``label`` of every place where a phrase stands."""
    found = []
    for phrase, label in phrases.items():
        parts = phrase.split()
        ends = F.filter(F.transform(words, lambda w, i: F.when(w == parts[-1], i)), lambda i: i.isNotNull())
        ends = F.when(F.array_contains(words, parts[-1]), ends).otherwise(F.array().cast("array<int>"))
        starts = F.transform(ends, lambda i: i - (len(parts) - 1))
        same = lambda s: _all(F.get(words, s + k) == p for k, p in enumerate(parts[:-1]))
        hits = F.filter(starts, lambda s: F.when(s >= 0, same(s)).otherwise(False))
        found.append(F.transform(hits, lambda s: F.struct(s.cast("long").alias("at"), F.lit(label).alias("label"))))
    return F.sort_array(F.concat(*found))


def _all(conditions) -> Column:
    """The conjunction of some conditions, true without any."""
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def _word_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The template words by the number of documents that hold them, rarest first."""
    held = F.array_intersect(F.lit(vocabulary), plain_words(F.col("text")))
    counts = {r["word"]: r["count"] for r in
              docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def run_length(template: str) -> int:
    """The number of words in a run that is compared with ``template``."""
    return math.ceil(RUN_LENGTH * len(template.split()))


def _blocks(text: Column, template: Column, run: Column) -> Column:
    """``line`` and ``held``, the number of template words, of every run that starts with such a word."""
    def runs(words: Column) -> Column:
        starts = F.filter(F.transform(words, lambda w, i: F.struct(w["word"].alias("word"), w["line"].alias("line"), i.alias("at"))),
                          lambda s: F.array_contains(template, s["word"]))
        return F.transform(starts, lambda s: F.struct(s["line"].alias("line"), F.size(F.array_intersect(
            F.slice(words, s["at"] + 1, run)["word"], template)).alias("held")))

    placed = F.flatten(F.transform(F.split(text, "\n"), lambda line, i: F.transform(
        plain_words(line), lambda w: F.struct(w.alias("word"), i.alias("line")))))
    return let(placed, runs)


def matching_blocks(docs: DataFrame, templates: dict[str, str] | None = None,
                    containment: float = CONTAINMENT) -> DataFrame:
    """Every line where a block begins that holds ``containment`` of a template's distinct words.

    Columns: ``doc_id``, ``text_hash``, ``line`` (from 0), ``label`` and
    ``share``, the largest part of the template's words that a block from that
    line holds. The templates are a parameter and few; the documents are never
    collected.
    """
    templates = templates if templates is not None else TEMPLATES
    sets = {label: sorted(set(text.split())) for label, text in templates.items()}
    order = _word_order(docs, sorted({w for words in sets.values() for w in words}))
    place = {w: i for i, w in enumerate(order)}
    index = []
    for label, words in sets.items():
        ordered, need = sorted(words, key=place.__getitem__), math.ceil(containment * len(words) - 1e-9)
        index += [(w, label, ordered, i, need, run_length(templates[label])) for i, w in enumerate(ordered[:len(words) - need + 1])]
    keys = sorted({row[0] for row in index}) or [""]
    index = docs.sparkSession.createDataFrame(
        index, "word string, label string, template array<string>, template_at int, need int, run int")
    rows = docs.select("doc_id", "text", F.array_intersect(F.lit(order), plain_words(F.col("text"))).alias("known"))
    pairs = (rows.where(F.arrays_overlap("known", F.lit(keys)))
             .select("*", F.posexplode("known").alias("at", "word")).join(F.broadcast(index), "word")
             .where("least(size(template) - template_at, size(known) - at) >= need"))
    # A document meets a template once, at the rarest word they share.
    common = F.array_intersect("known", "template")
    pairs = pairs.where((F.size(common) >= F.col("need")) & (F.get(common, F.lit(0)) == F.col("word")))
    blocks = F.filter(_blocks(F.col("text"), F.col("template"), F.col("run")), lambda b: b["held"] >= F.col("need"))
    return (pairs.select("doc_id", F.xxhash64("text").alias("text_hash"), "label", F.size("template").alias("n"), F.explode(blocks).alias("block"))
            .groupBy("doc_id", "text_hash", F.col("block.line").alias("line"), "label")
            .agg(F.max(F.col("block.held") / F.col("n")).alias("share")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """License evidence in every row of ``docs`` (``doc_id``, ``text``).

    ``n_words``; ``n_base`` places of fixed phrases, ``first_word`` and
    ``last_word`` the first and last of them (null without any) and
    ``base_labels``; ``labels`` adds those of matching templates, and ``score``
    is the best share of a template found in one block, 0 without a match.
    Labels are distinct, sorted and joined by commas. A null text has no words.
    """
    blocks = matching_blocks(docs, templates, containment).groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("found"), F.max("share").alias("score"))
    blocks = blocks.withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    phrases = phrases if phrases is not None else PHRASES
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), let(
        plain_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n"),
                                                       phrase_starts(w, phrases).alias("places"))).alias("w"))
    joined = rows.join(blocks, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    base = F.array_distinct(F.col("w.places.label"))
    every = F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", F.col("w.n").alias("n_words"), F.size("w.places").cast("long").alias("n_base"),
        F.get("w.places.at", F.lit(0)).alias("first_word"), F.array_max("w.places.at").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(every), ",").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
