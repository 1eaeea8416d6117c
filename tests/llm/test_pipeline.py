"""The corpus pipeline over the test tables and over odd rows."""

from __future__ import annotations

import corpus_pipeline
from cartwise.llm.common import in_written_order
from cartwise.llm.source_mixing import in_mixed_order, mix_sources, source_weights


def test_stages_keep_the_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.collect(), docs.schema)
    assert 0.6 * before < docs.count() < before
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert last.where("size(piece_ids) > 0").count() == docs.count()


def test_stages_take_odd_empty_and_clashing_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr(
        "*", "1 as toxicity", "2 as fingerprint", "3 as lang_pred", "4 as mix_slot", "5 as piece_ids")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, odd_dir)
            assert {*out.columns} == {*table.columns}, name
            assert out.count() <= table.count(), name


def test_written_documents_keep_their_place_in_the_mixture(spark, small_dir):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        out = corpus_pipeline.run(spark, small_dir)
    finally:
        spark.conf.unset(name)
    assert len(out.inputFiles()) > 1
    mixture = in_mixed_order(mix_sources(out.select("doc_id", "source"), source_weights(out))).collect()
    placed = out.select("doc_id", "mix_slot").orderBy("mix_slot").collect()
    assert [r.doc_id for r in placed] == [r.doc_id for r in mixture]
    assert [r.mix_slot for r in placed] == [*range(len(placed))]


def test_places_follow_the_numbers_of_files(spark, tmp_path):
    spark.range(0, 3000, 1, 3).write.option("maxRecordsPerFile", 300).parquet(f"{tmp_path}/rows")
    placed = in_written_order(spark.read.parquet(f"{tmp_path}/rows"), "place")
    assert placed.where("place = id").count() == 3000
