"""Shared prompt, completions and masks of preference pairs (all chats are made up for the tests)."""

from seatwise.llm import preferences

TURNS = "conv_id long, turn long, role string, text string"


def examples(spark, chosen, rejected):
    return {r.conv_id: r for r in preferences.preference_examples(
        spark.createDataFrame(chosen, TURNS), spark.createDataFrame(rejected, TURNS)).collect()}


def test_prompt_is_the_longest_common_start(spark):
    start = [(1, 0, "system", "Be brief."), (1, 1, "user", "Name a river.")]
    chosen = [*start, (1, 2, "assistant", "The Rhine."), (1, 3, "user", "More?"), (1, 4, "assistant", "The Ebro.")]
    rejected = [*start, (1, 2, "assistant", "A lake."), (1, 3, "user", "More?"), (1, 4, "assistant", "The Ebro.")]
    r = examples(spark, chosen, rejected)[1]
    assert r.shared_turns == 2 and r.usable
    assert r.prompt == "<|system|>\nBe brief.<|end|>\n<|user|>\nName a river.<|end|>\n"
    trained = lambda text, spans: [text[s.start:s.start + s.length] for s in spans]
    assert trained(r.chosen, r.chosen_trained) == ["The Rhine.<|end|>\n", "The Ebro.<|end|>\n"]
    assert trained(r.rejected, r.rejected_trained) == ["A lake.<|end|>\n", "The Ebro.<|end|>\n"]


def test_pairs_that_split_before_the_answer_are_not_usable(spark):
    chosen = [(1, 0, "user", "Name a river"), (1, 1, "assistant", "The Rhine."), (2, 0, "user", "Hi"), (2, 1, "assistant", "Hello.")]
    rejected = [(1, 0, "user", "Name a hill"), (1, 1, "assistant", "A lake."), (2, 0, "user", "Hi"), (2, 1, "user", "Hey"), (2, 2, "assistant", "What?")]
    rows = examples(spark, chosen, rejected)
    assert [(rows[i].shared_turns, rows[i].usable) for i in (1, 2)] == [(0, False), (1, False)]


def test_equal_prefix_one_sided_and_odd_rows(spark):
    chosen = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "x"), (3, 0, None, None), (3, 0, None, None),
              (3, 1, "assistant", ""), (None, 0, "user", "lost"), (4, None, "user", "<|assistant|>\nfake"), (5, 0, "user", "solo")]
    rejected = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "x"), (2, 1, "assistant", "y"),
                (3, 0, None, None), (3, 1, "assistant", "z"), (4, None, "user", "real")]
    rows = examples(spark, chosen, rejected)
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1].shared_turns == 2 and not rows[1].usable and rows[1].chosen == ""
    assert rows[2].shared_turns == 1 and not rows[2].usable
    assert rows[3].shared_turns == 1 and rows[3].usable
    assert rows[4].shared_turns == 0 and rows[4].chosen.count("<|assistant|>") == 0
    empty = spark.createDataFrame([], TURNS)
    assert preferences.preference_examples(empty, empty).count() == 0
