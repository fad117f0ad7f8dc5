"""Token counts that follow edits without encoding whole documents again.

A text is cut into leaves at places that no token can cross: before a blank
that follows a non-blank. A binary tree over the leaves holds the characters
and tokens below every node. An edit is found by descending the tree; only the
leaves it touches are encoded again, widened until both of their ends are safe
cuts again, and the sums above them are updated. Leaves that grow too long are
split, and the tree is laid out anew over the leaves in use; that adds up
numbers but encodes nothing. So edits stay cheap however many came before.

Trees are a column, so they are kept by writing the table and read back with it
when the next edits arrive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.tokens import default_ranks, encoder

LEAF_CHARS = 256
EDIT = "struct<start:bigint,removed:bigint,inserted:string>"
_CUT = re.compile(r"(?<=\S)[ \n]")


def _leaves(text: str) -> list[str]:
    """The text in pieces of ``LEAF_CHARS`` to about twice as many characters, each cut at a safe place.

    A text without a safe place stays whole, and a short one is a piece of its own.
    """
    out, start = [], 0
    while len(text) - start > 2 * LEAF_CHARS and (cut := _CUT.search(text, start + LEAF_CHARS)):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class TokenTree:
    """Characters and tokens of a text's leaves and of every node above them.

    Node ``i`` has the children ``2 i`` and ``2 i + 1``; the leaves are the
    last half of the nodes. Leaves may be empty, also between others.
    """

    def __init__(self, chars: Sequence[int], tokens: Sequence[int], ranks: str):
        self.chars, self.tokens, self.ranks = list(chars), list(tokens), ranks
        self.width = len(self.chars) // 2
        self.encoded_chars = 0

    @classmethod
    def of(cls, text: str, ranks: str) -> "TokenTree":
        tree = cls([], [], ranks)
        tree._lay_out([(len(leaf), tree._count(leaf)) for leaf in _leaves(text)])
        return tree

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(encoder(self.ranks).encode_ordinary(text))

    def _lay_out(self, leaves: list[tuple[int, int]]) -> None:
        """Build the tree over ``leaves``, given as characters and tokens; empty ones are left out."""
        leaves = [leaf for leaf in leaves if leaf[0]] or [(0, 0)]
        self.width = 1 << (len(leaves) - 1).bit_length()
        spare = [0] * (self.width - len(leaves))
        self.chars = [0] * self.width + [c for c, _ in leaves] + spare
        self.tokens = [0] * self.width + [n for _, n in leaves] + spare
        for i in range(self.width - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last used one at the end), and where it starts."""
        i, start = 1, 0
        while i < self.width:
            i *= 2
            if at >= start + self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i, start

    def edit(self, text: str, start: int, removed: int, inserted: str) -> str:
        """Replace ``removed`` characters of ``text`` from ``start`` by ``inserted``; returns the new text.

        Places beyond the end of the text mean its end.
        """
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        first, low = self._leaf_at(start)
        last, at = self._leaf_at(max(end - 1, start))
        high = at + self.chars[last]
        new = text[:start] + inserted + text[end:]
        grown = len(new) - len(text)

        def safe(cut: int) -> bool:
            return cut <= 0 or cut >= len(new) or (new[cut] in " \n" and not new[cut - 1].isspace())

        while not safe(low):
            first -= 1
            low -= self.chars[first]
        while not safe(high + grown):
            last += 1
            high += self.chars[last]
        parts = [(len(part), self._count(part)) for part in _leaves(new[low:high + grown])]
        room = last - first + 1
        if len(parts) > room:
            old = list(zip(self.chars[self.width:], self.tokens[self.width:]))
            self._lay_out([*old[:first - self.width], *parts, *old[last + 1 - self.width:]])
            return new
        parts += [(0, 0)] * (room - len(parts))
        self.chars[first:last + 1], self.tokens[first:last + 1] = map(list, zip(*parts))
        changed = {i // 2 for i in range(first, last + 1)}
        while changed != {0}:
            for i in changed:
                self._add_up(i)
            changed = {i // 2 for i in changed}
        return new


def apply_edits(text: str, tree: TokenTree, edits: Iterable) -> str:
    """Apply edits, each placed in the text as the ones before have left it."""
    for edit in edits:
        text = tree.edit(text, edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
    return text


def with_token_tree(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``tree``, the characters and tokens of its text's nodes (empty text for null).

    Write the result to keep the trees; :func:`recount` goes on from them. A
    column ``tree`` that is there already is replaced.
    """
    ranks = ranks_path or default_ranks()

    @F.pandas_udf("struct<chars:array<int>,tokens:array<int>>")
    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [TokenTree.of(t or "", ranks) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn("tree", build("text"))


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """``docs`` with ``edits``, the rows of that table for each ``doc_id`` in the order of ``nth``.

    ``edits`` has ``doc_id``, ``nth``, ``start``, ``removed`` and ``inserted``;
    a document without any gets an empty list, edits of other ids are ignored.
    Rows that share a ``doc_id`` get the same edits, rows without one get none,
    and a column ``edits`` that is there already is replaced.
    """
    listed = edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("nth", "start", "removed", "inserted"))).alias("edits"))
    joined = docs.drop("edits").join(listed, "doc_id", "left")
    return joined.withColumn("edits", F.coalesce(F.transform("edits", lambda e: e.dropFields("nth").cast(EDIT)), F.array().cast(f"array<{EDIT}>")))


def recount(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with its edits applied and its token counts brought up to date.

    ``docs`` has ``text``, ``tree`` (see :func:`with_token_tree`) and
    ``edits`` (an array of ``start``, ``removed``, ``inserted``). ``text`` and
    ``tree`` are replaced, ``edits`` goes; ``n_tokens_before``, ``n_tokens``
    and ``encoded_chars``, the characters that had to be encoded, are added, in
    place of columns of these names. A null list has no edits; a null text is
    empty.
    """
    ranks = ranks_path or default_ranks()

    @F.pandas_udf("struct<text:string,chars:array<int>,tokens:array<int>,encoded:bigint>")
    def update(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        rows = []
        for text, chars, tokens, todo in zip(texts, trees["chars"], trees["tokens"], edits):
            tree = TokenTree(chars.tolist(), tokens.tolist(), ranks)
            new = apply_edits(text or "", tree, todo if todo is not None else ())
            rows.append((new, tree.chars, tree.tokens, tree.encoded_chars))
        return pd.DataFrame(rows, columns=["text", "chars", "tokens", "encoded"])

    others = [c for c in docs.columns if c not in ("text", "tree", "edits", "n_tokens_before", "n_tokens", "encoded_chars")]
    done = docs.select(*others, F.get("tree.tokens", F.lit(1)).cast("long").alias("n_tokens_before"),
                       update("text", "tree", "edits").alias("_new"))
    return done.select(*others, F.col("_new.text").alias("text"), F.struct("_new.chars", "_new.tokens").alias("tree"),
                       "n_tokens_before", F.get("_new.tokens", F.lit(1)).cast("long").alias("n_tokens"),
                       F.col("_new.encoded").alias("encoded_chars"))
