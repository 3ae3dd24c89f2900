import os

import pytest

from corpus_pipeline import STAGES, run
from tasador.session import land


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_stage_keeps_columns_and_only_removes_what_it_should(spark, data_root, tmp_path, folder):
    sf_dir = os.path.join(data_root, folder)
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    kept = {}
    for name, stage in STAGES[:-1]:
        out = land(stage(spark, docs, sf_dir), str(tmp_path / name))
        assert out.columns == docs.columns and out.join(docs, "doc_id", "left_anti").count() == 0
        kept[name], docs = out.count() / docs.count(), out
    assert kept["quality rules"] > 0.7 and kept["similar documents"] > 0.7 and kept["benchmark leaks"] > 0.9 and kept["secrets"] == 1
    packed = STAGES[-1][1](spark, docs, sf_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run_packs_the_corpus(spark, data_root):
    assert run(spark, os.path.join(data_root, "sf0.001")).where("length > 1024 or offset + length > 1024").count() == 0
