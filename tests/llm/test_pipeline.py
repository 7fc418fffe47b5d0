"""The whole pipeline on the small example tables."""

import os

import pytest

import corpus_pipeline
from cadence.llm.common import store
from cadence.sources.tables import read_table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


def test_stages(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, small_dir), "stage", result=True)
        assert docs.columns == columns, name
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0.5 * before < len(kept) < before
    packed = store(corpus_pipeline.STAGES[-1][1](spark, docs, small_dir), "stage")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
