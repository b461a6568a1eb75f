"""The corpus pipeline on a small folder of tables."""

import corpus_pipeline
from postsift.llm import mixing


def test_every_stage_keeps_the_columns_and_tokens_cover_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = kept.count()
        kept = stage(spark, kept, small_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert 0 < kept.count() <= before
    assert 0.7 * docs.count() < kept.count() < docs.count()
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.select("doc_id").distinct().count() == kept.count()
    slots = {r.doc_id: r.slot for r in mixing.mix(kept, "source", "doc_id").collect()}
    rows = tokens.select("doc_id", "slot").collect()
    assert all(slots[r.doc_id] == r.slot for r in rows)
    assert [r.slot for r in rows] == sorted(slots[r.doc_id] for r in rows)
