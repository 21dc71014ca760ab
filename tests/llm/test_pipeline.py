"""Every stage of the corpus pipeline on the small and the odd dataset."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages_keep_the_columns_and_only_take_away(spark, request, folder, tmp_path):
    source = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES, 1):
        out = str(tmp_path / str(number))
        stage(spark, docs, source).write.parquet(out)
        before, docs = docs, spark.read.parquet(out)
        if number < len(corpus_pipeline.STAGES):
            assert docs.columns == columns and 0.7 * left < docs.count() <= left, name
            left = docs.count()
    assert docs.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()
