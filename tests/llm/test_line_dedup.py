"""Recurring line templates go from all documents but one; everything else stays."""

import random

import pytest
from corpus import CLASHING, documents, odd_texts

from seatwise.llm import lines


def test_template_with_variable_fields_is_dropped_but_kept_once(spark):
    body = [" ".join(f"{w}{x}" for x in "abcdefgh"[:5 + i % 3]) for i, w in enumerate("stuvwxyz")]
    foot = [f"Copyright {2000 + i} Example Press , page {i} of 99" for i in range(8)]
    texts = [f"{b}\n{f}\nlast {b[:2]}" for b, f in zip(body, foot)] + ["alone here, nothing else", None, ""]
    rows = {r.doc_id: r for r in lines.drop_recurring_lines(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0].text == texts[0] and rows[0].n_dropped_lines == 0
    for i in range(1, 8):
        assert rows[i].text == f"{body[i]}\nlast {body[i][:2]}"
        assert rows[i].n_dropped_lines == 1 and rows[i].n_chars == len(rows[i].text)
    assert [rows[i].text for i in (8, 9, 10)] == texts[8:]


def test_lines_of_too_few_documents_stay(spark):
    texts = ["the very same closing line\nA", "the very same closing line\nB", "the very same closing line"]
    out = lines.drop_recurring_lines(documents(spark, texts), min_docs=4).collect()
    assert {r.doc_id: r.text for r in out} == dict(enumerate(texts))


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, odd_texts(), clashing=True)
    out = lines.drop_recurring_lines(docs)
    assert out.columns == [*docs.columns, "n_dropped_lines"]
    rows = out.collect()
    assert len(rows) == docs.count()
    assert all(r[c] == str(r.doc_id) for r in rows for c in CLASHING)
    assert lines.drop_recurring_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [200, 1_000, 5_000, 20_000])
def test_fields_of_words_stay_fields_in_any_corpus(spark, size):
    rng = random.Random(size)
    word = lambda kind: f"{kind}{''.join(rng.choice('aeiou') for _ in range(2))}{rng.choice('bcdfghklmnpr')}"
    signed = [f"Written for you by {word('N')} from our office in {word('T')} today" for _ in range(size)]
    # Prose with the same beginning and length, one line in five.
    prose = [" ".join(["Written for you", *(word(rng.choice("xyz")) for _ in range(8))]) for _ in range(size // 5)]
    out = lines.drop_recurring_lines(documents(spark, signed + prose)).collect()
    assert {r.doc_id for r in out if not r.n_dropped_lines} == {0, *range(size, size + size // 5)}
    found = lines.recurring_lines(documents(spark, signed)).select("template", "n_docs").distinct().collect()
    assert [tuple(r) for r in found] == [("Written for you by <*> from our office in <*> today", size)]


def test_lines_that_only_begin_alike_stay(spark):
    ends = ["leave", "sing aloud", "go home", "go north", "go away", "go to sea", "go to Rome", "go to bed", "see the moon", "see the king",
            "eat", "rest here", "ask", "be brave", "be kind", "be heard", "be there", "be loved", "go to court", "go to town", "see the fair"]
    texts = [f"I want to {end}" for end in ends] + [f"Last changed on {i}.5.2020" for i in range(6)] + ["I want to stop now"] * 5
    out = lines.drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.doc_id for r in out if r.n_dropped_lines} == {*range(22, 27), *range(28, 32)}
