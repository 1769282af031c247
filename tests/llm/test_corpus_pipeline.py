"""Every pipeline stage keeps clean rows and the document columns."""

from __future__ import annotations

import corpus_pipeline
from tilescope.llm import queries


def test_stages_keep_columns_and_only_shrink(spark, data_dir):
    base = f"{data_dir}/odd"
    docs = queries.table(spark, base, "documents")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns and dict(kept.dtypes) == dict(docs.dtypes), name
        kept = kept.checkpoint()
        assert 0 < kept.count() <= rows
        docs, rows = kept, kept.count()
    assert corpus_pipeline.run(spark, base).count() == rows
