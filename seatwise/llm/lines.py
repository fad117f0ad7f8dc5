"""Dropping lines that follow a template many documents share.

Lines are sorted into a tree of fixed depth: first by their number of tokens,
then by their leading tokens, with a wildcard for tokens that hold a digit. In
a leaf that enough documents reach, lines that differ only in tokens with
digits share a template. So do lines with other fields, such as names: of the
words after the leading ones, most must be the same, and they must belong
together, which is judged by shares and not by counts: documents with one of
these words at its place mostly have the others too. So a common name stays a
field however large the corpus is, and prose that begins alike is no template.
One document, the one with the smallest id, keeps its lines, so no text is lost
from the corpus. A field among the leading tokens splits its template, unless
it holds digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.text import BLANKS, let
from seatwise.session import cut_lineage

LEADING_TOKENS = 3
MIN_DOCS = 5
# Shorter lines ("Yes.", a lone heading) are left alone.
MIN_TOKENS = 3
# Part of a template's tokens, and of its words after the leading tokens, that must be fixed.
MIN_FIXED = 0.6
# Part of the documents with a fixed word at its place that must follow the template, for half of its words.
MIN_SHARE = 0.5
# Words after the leading tokens that must belong together; "go to" alone makes no template of "I want to go to ...".
MIN_BOUND = 3
WILDCARD = "<*>"
_VARIABLE = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*"


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


def _n_tokens(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _leaf(line: Column) -> Column:
    """The leaf of a trimmed line: token count and leading tokens, as a hash; null for short lines."""
    tokens = _n_tokens(line)
    lead = F.regexp_replace(F.substring_index(line, " ", LEADING_TOKENS), _VARIABLE, WILDCARD)
    return F.when((line != "") & (tokens >= MIN_TOKENS), F.xxhash64(tokens, lead))


def _lines(docs: DataFrame) -> DataFrame:
    """Each distinct line of each document once: ``doc_id``, ``line``, ``leaf``."""
    lines = F.array_distinct(F.transform(F.split("text", "\n"), _trimmed))
    return (docs.select("doc_id", F.explode(lines).alias("line"))
            .withColumn("leaf", _leaf(F.col("line"))).where("leaf is not null"))


def _part(n: Column) -> Column:
    """The least whole number that is ``MIN_FIXED`` of ``n``."""
    return F.ceil(n * MIN_FIXED - 1e-9).cast("int")


def _bound_words(known: Column, need: Column) -> Column:
    """The ``need`` words of a line that belong together best: their hash as ``key``, and ``least``.

    ``known`` has ``held``, the documents with a word at its place, and
    ``place``. Fixed words of one template are held by equally many documents,
    so the words are taken from a row of similar counts. The more common half
    may stand in other templates too, unless fewer than ``MIN_BOUND`` words
    would be left; ``least`` is what the others ask for.
    """
    middle = F.least(F.floor((need - 1) / 2).cast("int"), need - MIN_BOUND)

    def pick(words: Column) -> Column:
        likeness = lambda i: F.get(words, i + need - 1)["held"] / F.get(words, i + middle)["held"]
        starts = F.transform(F.sequence(F.lit(0), F.size(words) - need), lambda i: F.struct(likeness(i), (-i).alias("at")))
        return let(-F.array_max(starts)["at"], lambda i: F.struct(
            F.xxhash64(F.slice(words, i + 1, need)).alias("key"),
            (F.get(words, i + middle)["held"] * MIN_SHARE).alias("least")))

    return let(F.sort_array(known, asc=False), pick)


def _shared_lines(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """The distinct lines of shared leaves, and ``line_hash``, ``key``, ``n_docs``, ``first_id`` of those with a shared template."""
    shared = cut_lineage(_lines(docs).groupBy("leaf").count().where(F.col("count") >= min_docs).select("leaf"), "leaves")
    line, lead = F.col("line"), F.substring_index("line", " ", LEADING_TOKENS)
    lines = _lines(docs).join(shared, "leaf").groupBy("leaf", "line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    lines = cut_lineage(lines.select(
        "*", F.xxhash64("line").alias("line_hash"), _n_tokens(line).alias("n_tokens"),
        (LEADING_TOKENS - F.regexp_count(lead, F.lit(_VARIABLE))).alias("n_lead"),
        (_n_tokens(line) - F.regexp_count(line, F.lit(_VARIABLE))).alias("n_words"),
        F.xxhash64("leaf", F.regexp_replace(line, _VARIABLE, WILDCARD)).alias("form")), "shared_lines")
    # Long lines have many words, so a word carries the hash of its line, not the line.
    words = (lines.select("leaf", "line_hash", "n", F.posexplode(F.split("line", " ")).alias("at", "token"))
             .where((F.col("at") >= LEADING_TOKENS) & ~F.col("token").rlike("[0-9]"))
             .select("line_hash", "n", F.xxhash64("leaf", "at", "token").alias("place")))
    held = words.groupBy("place").agg(F.sum("n").alias("held")).where(F.col("held") >= min_docs)
    known = (words.select("line_hash", "place").join(held, "place").groupBy("line_hash")
             .agg(F.collect_list(F.struct("held", "place")).alias("known")))
    rest = F.col("n_words") - F.col("n_lead")
    need = F.greatest(_part(rest), _part(F.col("n_tokens")) - F.col("n_lead"), F.lit(MIN_BOUND))
    same = F.when(F.col("n_words") >= _part(F.col("n_tokens")), F.struct(F.col("form").alias("key"), F.lit(0.0).alias("least")))
    alike = F.when((need < rest) & (F.size("known") >= need), _bound_words(F.col("known"), need))
    keys = cut_lineage(lines.drop("line", "leaf").join(known, "line_hash", "left")
                       .select("line_hash", "n", "first_id", F.explode(F.array_compact(F.array(same, alike))).alias("by"))
                       .select("line_hash", "n", "first_id", "by.*"), "line_keys")
    templates = (keys.groupBy("key").agg(F.sum("n").alias("n_docs"), F.min("first_id").alias("first_id"), F.max("least").alias("least"))
                 .where((F.col("n_docs") >= min_docs) & (F.col("n_docs") >= F.col("least"))).drop("least"))
    widest = F.max(F.struct("n_docs", "key", "first_id")).alias("by")
    found = keys.select("line_hash", "key").join(templates, "key").groupBy("line_hash").agg(widest)
    return lines, found.select("line_hash", "by.*")


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every distinct line whose template ``min_docs`` documents share.

    Columns: ``line_hash`` (of the trimmed line), ``template`` (the tokens that
    most of its documents have, and wildcards), ``n_docs`` and ``first_id``, the
    smallest id among the template's documents. Documents are counted by row,
    so copies of a document count like others.
    """
    lines, found = _shared_lines(docs, min_docs)
    found = cut_lineage(found, "recurring_lines")
    tokens = (found.join(lines.select("line_hash", "line", "n"), "line_hash")
              .select("key", "n_docs", "n", F.posexplode(F.split("line", " ")).alias("at", "token"))
              .groupBy("key", "n_docs", "at", "token").agg(F.sum("n").alias("n")))
    usual = tokens.groupBy("key", "n_docs", "at").agg(F.max(F.struct("n", "token")).alias("top"))
    fixed = (F.col("top.n") > MIN_SHARE * F.col("n_docs")) & ~F.col("top.token").rlike("[0-9]")
    parts = F.sort_array(F.collect_list(F.struct("at", F.when(fixed, F.col("top.token")).otherwise(WILDCARD).alias("token"))))
    templates = usual.groupBy("key").agg(parts.alias("parts")).select("key", F.array_join("parts.token", " ").alias("template"))
    return found.join(templates, "key").select("line_hash", "template", "n_docs", "first_id")


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without lines that follow a shared template, plus ``n_dropped_lines``.

    ``docs`` has ``doc_id``, ``text`` and any other columns but
    ``n_dropped_lines``; all rows and columns stay, ``text`` may become empty
    and ``n_chars``, if there is one, is brought in line with it. Null texts
    stay null. Rows that share a ``doc_id`` lose the same lines; a null
    ``doc_id`` loses none.
    """
    recurring = cut_lineage(_shared_lines(docs, min_docs)[1].select("line_hash", "first_id"), "recurring_lines")
    found = (_lines(docs).select("doc_id", F.xxhash64("line").alias("line_hash")).join(recurring, "line_hash")
             .where("doc_id <> first_id").groupBy(F.col("doc_id").alias("drop_id"))
             .agg(F.collect_set("line_hash").alias("drop_lines")))
    # Both sides are sorted by id whatever their size: the list of lines grows with the corpus.
    found = cut_lineage(found, "dropped_lines").hint("merge")
    joined = docs.join(found, docs["doc_id"] == found["drop_id"], "left")
    lines = F.split(docs["text"], "\n")
    left = F.filter(lines, lambda line: ~F.array_contains(found["drop_lines"], F.xxhash64(_trimmed(line))))
    hit = found["drop_lines"].isNotNull() & docs["text"].isNotNull()
    text = F.when(hit, F.array_join(left, "\n")).otherwise(docs["text"])
    dropped = F.when(hit, F.size(lines) - F.size(left)).otherwise(0)
    new = {"text": text, "n_chars": F.when(hit, F.length(text).cast("long")).otherwise(docs["n_chars"])
           if "n_chars" in docs.columns else None}
    return joined.select(*[new[c].alias(c) if c in new else docs[c] for c in docs.columns],
                         dropped.alias("n_dropped_lines"))
