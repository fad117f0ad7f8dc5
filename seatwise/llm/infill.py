"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

Texts are cut as UTF-8 bytes. To tell character positions from byte positions,
only the characters of more than one byte are listed, each with the bytes that
it and those before it take up beyond one. A binary search in that short list
converts a cut; between its entries, and in a plain ASCII text throughout, the
two positions differ by a constant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 documents, so many are rearranged, and so many of these begin with the suffix.
REARRANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


class WideCharacters:
    """Where the characters of more than one byte are in a UTF-8 text."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        self.excess = np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)

    def chars_before(self, byte: int) -> int:
        """The number of characters before a byte position that no character straddles."""
        wide = np.searchsorted(self.starts, byte)
        return int(byte - (self.excess[wide - 1] if wide else 0))

    def byte_of(self, char: int) -> int:
        """The byte position at which a character starts."""
        # Where each wide character stands among all characters.
        at = self.starts - np.concatenate([[0], self.excess[:-1]]) if len(self.starts) else self.starts
        wide = np.searchsorted(at, char)
        return int(char + (self.excess[wide - 1] if wide else 0))


def unit_ends(data: np.ndarray) -> np.ndarray:
    """The byte positions where units end: a word with the blanks before it, or the blanks at the end."""
    blank = _BLANK[data]
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and blank[-1] else ends


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four numbers that depend on the document's id alone; a null id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def rearrange(doc_id: int | None, text: str | None, seed: int = SEED,
              by_word: bool = True) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of the prefix and of the middle, and the output for one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data, np.uint8)
    ends = unit_ends(codes) if by_word else None
    n = len(ends) if by_word else len(text or "")
    first, second, whether, order = draws(doc_id, seed)
    marked = any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE))
    if not data or marked or whether % 100 >= REARRANGED_PERCENT:
        return n, "plain", None, None, text or ""
    wide = WideCharacters(codes)
    cuts = sorted(draw % (n + 1) for draw in (first, second))
    if by_word:
        low, high = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
        before, upto = wide.chars_before(low), wide.chars_before(high)
    else:
        before, upto = cuts
        low, high = wide.byte_of(before), wide.byte_of(upto)
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (data[:low], data[low:high], data[high:]))
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", before, upto - before, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", before, upto - before, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = SEED, by_word: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    A text is cut at two places between its ``n`` units, words or, without
    ``by_word``, characters; they are drawn from ``seed`` and ``doc_id``.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or, with the text unchanged and no lengths, ``plain``.
    Empty texts and texts that hold one of the marks stay plain, so every
    output can be undone; a null text is empty. Repeated rows stay, and other
    columns do not matter.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearrange(doc_id, text.as_py(), seed, by_word)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))]
            n, form, before, middle, output = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    return (F.when(form == "psm", F.concat(*[F.get(parts, F.lit(i)) for i in in_order["psm"]]))
            .when(form == "spm", F.concat(*[F.get(parts, F.lit(i)) for i in in_order["spm"]])).otherwise(output))
