"""Fill-in-the-middle texts against a plain version that counts characters one by one."""

import hashlib
import re

import numpy as np
import pytest
from corpus import documents, odd_texts
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatwise.llm import infill

# Made-up texts with blanks in odd places, wide characters and the marks themselves.
TEXTS = odd_texts() + [" lead and trail ", "é", " ", "a <P> mark", "half <S", "<M>", "\U0001F600 \U0001F600 ü\tü", "a b c d"] * 4


def plain(doc_id, text, by_word=True):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text) if by_word else list(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    i, j = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if h4 % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("by_word", [True, False])
def test_outputs_and_their_way_back(spark, by_word):
    made = infill.fill_in_middle(documents(spark, TEXTS, clashing=True), by_word=by_word)
    rows = made.withColumn("back", infill.restored(F.col("form"), F.col("output"))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain(i, t, by_word) for i, t in enumerate(TEXTS)}
    assert all(r.back == (TEXTS[r.doc_id] or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


@given(st.text(alphabet="ab é€\U0001F600\n"))
def test_positions_of_characters_and_bytes(text):
    wide = infill.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    for char in range(len(text) + 1):
        byte = len(text[:char].encode())
        assert wide.chars_before(byte) == char and wide.byte_of(char) == byte


def test_empty_table_and_null_id(spark):
    docs = documents(spark, ["same words", "same words"])
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
    nulled = infill.fill_in_middle(docs.selectExpr("cast(null as bigint) as doc_id", "text")).collect()
    assert len(nulled) == 2 and nulled[0] == nulled[1] and nulled[0].n == 2
