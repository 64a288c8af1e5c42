"""The stages together on a folder of real shape."""

import corpus_pipeline
from strata.sources.tables import read_table


def test_stages_keep_the_columns_and_only_remove_documents(spark, small):
    docs = read_table(spark, small, "documents")
    before, columns = docs.count(), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert mixed.columns == [*columns, "copy"] and mixed.count() > 0
    assert mixed.join(docs, "doc_id", "left_anti").count() == 0
