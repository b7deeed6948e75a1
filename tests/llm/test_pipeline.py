import corpus_pipeline
from examflow.llm.decontaminate import find_leaks
from examflow.llm.secret_scan import find_secrets
from examflow.llm.shingle_join import near_copy_classes
from examflow.llm.stored import store


def test_every_stage_takes_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    benchmark = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, odd_dir), "tested")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    assert near_copy_classes(docs).where("component_id <> doc_id").count() == 0
    assert find_leaks(docs, benchmark).count() == 0
    assert find_secrets(docs).where("n_assign + n_access + n_confirmed > 0").count() == 0
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert mixed.columns == [*columns, "mix_words"] and mixed.count() > 0
