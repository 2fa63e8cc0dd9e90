import os

from tarmac.plans import comparison
from tests.oracle import assert_same


def test_comparison_matches_sql_and_writes_differences(spark, odd, scratch):
    found = comparison.batch_stream_comparison(spark, odd, os.path.join(scratch, "differences"))
    assert_same(found, odd, comparison.BATCH_STREAM_COMPARISON_SQL)
    for r in found.collect():
        written = spark.read.parquet(os.path.join(scratch, "differences", r.table_name))
        assert written.count() == r.n_different + r.n_batch_only + r.n_stream_only
