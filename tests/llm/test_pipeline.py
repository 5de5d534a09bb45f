"""The pipeline's stages on odd rows and on empty tables."""

import corpus_pipeline


def test_stages_keep_columns_and_decide(spark, docs, no_docs, sf001):
    for table in (docs, no_docs):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, sf001)
            assert kept.columns == table.columns
        count = kept.count()
        assert count < table.count() or not count
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
        assert packed.filter("piece = 0").count() == count


def test_run_packs_documents(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 50
