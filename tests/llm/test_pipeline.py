"""The stages that prepare a corpus, one after the other on small tables."""

import os

import pytest

import corpus_pipeline
from ledgerwatch.llm.queries import table


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_all_stages_on_odd_rows(spark, odd):
    docs = table(spark, odd, "documents")
    left = {docs.count()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, odd)
        assert found.columns == docs.columns, name
        docs = spark.createDataFrame(found.collect(), docs.schema)
        left.add(docs.count())
    assert docs.count() == min(left) > 0
    ids = corpus_pipeline.run(spark, odd)
    assert ids.columns == ["doc_id", "n_tokens", "ids"]
    assert ids.count() == docs.count()


def test_stages_take_tables_with_other_columns(spark, odd):
    """Names that the operators use inside, and no count of characters."""
    docs = table(spark, odd, "documents").selectExpr("doc_id", "text", "lang as score", "source as row", "1 as mark")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns
