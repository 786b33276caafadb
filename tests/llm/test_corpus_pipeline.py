"""All stages of the corpus pipeline over documents with nulls, repeated rows and extra columns."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_all_columns_of_odd_documents(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    # Names that the operators use themselves.
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in ("of", "copy", "copies", "clean", "row", "key")})
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        found = corpus_pipeline.cut_lineage(stage(spark, docs, odd_tables), "stage")
        if name == "token ids":
            assert found.count() == docs.count()
            break
        assert found.columns == docs.columns
        assert found.where("of != concat('of', doc_id) or copies != concat('copies', doc_id) or clean != concat('clean', doc_id)").isEmpty()
        if name != "source mix":
            assert 0.3 * before < found.count() <= before
        docs = found


def test_stages_of_no_documents(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_tables).isEmpty()
