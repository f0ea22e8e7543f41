"""The corpus pipeline on made-up documents with odd ids and clashing column names."""

import os

import pytest

import corpus_pipeline as pipeline
from ledgerlens import session

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string, lines_removed string"


@pytest.fixture()
def corpus(spark, prose, tmp_path):
    passage = " ".join(prose(30, 900))
    texts = [(i, " ".join(prose(60, i))) for i in range(30)]
    texts += [
        (None, " ".join(prose(40, 50)) + " " + passage), (None, " ".join(prose(60, 51))),
        (3, " ".join(prose(40, 52)) + " " + passage), (40, texts[5][1] + " more"), (41, None), (42, ""), (43, "short"),
    ]
    rows = [(doc, text, "en", "web", len(text or ""), f"own {i}", f"own {i}") for i, (doc, text) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), spark.read.parquet(f"{tmp_path}/documents.parquet"), passage


def test_stages_keep_rows_and_columns_of_their_own(spark, corpus):
    folder, docs, passage = corpus
    rows = {r.quality: r for r in docs.collect()}
    good = pipeline.keep_quality(spark, docs, folder)
    assert good.columns == docs.columns
    assert {r.quality: r for r in good.collect()} == {k: r for k, r in rows.items() if len((r.text or "").split()) >= 10}
    lines = pipeline.drop_lines(spark, docs, folder)
    assert lines.columns == docs.columns
    assert {r.quality: r.lines_removed for r in lines.collect()} == {k: k for k, r in rows.items() if r.text and k != "own 33"}
    # A leak goes with or without an id, and takes no other row of its id along.
    clean = pipeline.drop_leaks(spark, docs, folder).collect()
    assert {r.quality: r for r in clean} == {k: r for k, r in rows.items() if passage not in (r.text or "")}
    assert pipeline.drop_leaks(spark, docs.limit(0), folder).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_the_whole_run_leaves_only_its_result(spark, corpus):
    folder, _, _ = corpus
    spark.conf.set(session.OUTPUT_DIR_CONF, f"{folder}/out")
    try:
        packed = pipeline.run(spark, folder)
        assert {r.doc_id for r in packed.collect()} == {None, *range(30)}
    finally:
        spark.conf.unset(session.OUTPUT_DIR_CONF)
    tables = {where for where, _, files in os.walk(f"{folder}/out") if "_SUCCESS" in files}
    assert [os.path.basename(table) for table in tables] == [str(len(pipeline.STAGES) - 1)]
