"""The stages chained on given documents: columns, what goes and what stays."""

import corpus_pipeline
from support import data_dir

from seatwise.llm import decontaminate, simhash
from seatwise.session import cut_lineage


def test_stages_keep_columns_and_take_effect(spark):
    path = data_dir("sf0.001")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, benchmark = docs.columns, spark.read.parquet(f"{path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, path), "pipeline-test")
        assert docs.columns == columns, name
    assert decontaminate.benchmark_report(docs, benchmark).where("contaminated").count() == 0
    assert simhash.near_duplicates(docs).where("doc_id <> component_id").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.select("doc_id").distinct().count() == docs.count() > 50


def test_stages_take_an_empty_table(spark):
    path = data_dir("sf0.001")
    empty = spark.read.parquet(f"{path}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, path).count() == 0, name


def test_documents_left_without_a_line_go(spark):
    notice = "This notice stands below every page of our site"
    owns = ["The river rose in May", "Two lamps hung there", "Nobody saw it coming, not even her", "Bread is best on the day"]
    texts = [notice] * 8 + [f"{notice}\n{own}" for own in owns] + ["", " ", None]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert sorted(left) == [0, *range(8, 15)]
    assert left[0] == notice and [left[i] for i in range(8, 12)] == owns and left[14] is None


def test_one_near_copy_stays_whatever_the_ids(spark):
    rows = [(None, "alone without an id"), (None, "another one without an id"), (None, "a pair of copies, no ids"), (None, "a pair of copies, no ids"),
            (1, "an id on one of two copies"), (None, "an id on one of two copies"), (2, "the same row again"), (2, "the same row again"),
            (3, "one id for two different texts"), (3, "this is the second text of that id"), (5, "plain copies of a text"), (4, "plain copies of a text")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    out = corpus_pipeline.keep_one_near_copy(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == sorted({*rows} - {(None, rows[4][1]), (5, rows[10][1])}, key=str)
