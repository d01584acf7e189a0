"""The steps in a row: what each takes out is gone, clean documents stay."""

from __future__ import annotations

import corpus_pipeline
from flightlens.llm import benchmark_overlap, near_duplicates


def test_steps_take_effect(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for number, (_, step) in enumerate(corpus_pipeline.STAGES[:4]):
        step(spark, docs, tables).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns
        sizes.append(docs.count())
        if number == 1:
            assert near_duplicates.near_duplicates(docs).where("not kept").count() == 0
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > sizes[4] > sizes[0] / 2
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    assert benchmark_overlap.benchmark_matches(docs, benchmark).where("contaminated").count() == 0


def test_run_gives_ids_and_the_same_text(spark, data_root):
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumnRenamed("text", "original")
    assert found.count() > 0 and found.where("size(ids) = 0 and text <> ''").count() == 0
    assert found.join(docs, "doc_id").where("text = original").count() > 0.5 * found.count()
