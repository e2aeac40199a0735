"""The stages of the corpus pipeline in a row, on made-up rows."""

import os

import pytest

import corpus_pipeline
from tests.llm.rows import documents


def test_stages(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    made, to_df = documents(spark)
    docs = to_df([r for r in made if r[0] is not None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    seen = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, seen, str(tmp_path))
        assert after.columns == docs.columns
        assert after.select("doc_id").subtract(seen.select("doc_id")).isEmpty()
        seen = after
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and not ids & {1000, 1001, 1002, 1003}


def test_unlabelled_documents_stay(spark):
    made, to_df = documents(spark)
    bare = [(r[0], r[1], None, *r[3:]) for r in made]
    kept = corpus_pipeline.keep_known_languages(spark, to_df(bare), "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, to_df([r for r in bare if any(c.isalpha() for c in r[1] or "")]).collect()))


def test_each_text_is_judged_once(spark):
    _, to_df = documents(spark)
    docs = to_df([(1, "made up", "aa", *"wxyz"), (2, "words", "bb", *"wxyz"), (3, "for tests", "aa", *"wxyz")])
    plan = corpus_pipeline.keep_known_languages(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
