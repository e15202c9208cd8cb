"""Stored tables: half-written ones don't count, batches can be replayed, untouched documents keep their rows."""
from quill.operators.index import build_index
from quill.operators.text import standard_postings
from quill.sources.store import written_once


def index_rows(index):
    return sorted((r.term, r.doc, [tuple(h) for h in r.hits]) for r in index.collect())


def test_a_table_is_made_once_and_only_counts_when_whole(spark, scratch_dir):
    spark.range(5).write.parquet(f"{scratch_dir}/t/rows")  # as left by a stop before the end
    assert written_once(spark, f"{scratch_dir}/t", lambda: spark.range(3)).count() == 3
    assert written_once(spark, f"{scratch_dir}/t", lambda: spark.range(9)).count() == 3
