"""Tables kept between steps."""

import glob

import pyarrow.parquet as pq

from cropwise.llm.scratch import LARGE_ROWS_AT_ONCE, Scratch


def test_few_large_rows_at_once(spark):
    scratch = Scratch(spark, "large-rows")
    saved = scratch.save(spark.range(0, 30, 1, 1).selectExpr("id", "sequence(1, 1000) AS numbers"), "table", large_rows=True)
    (file,) = glob.glob(f"{scratch.root.removeprefix('file:')}/table/*.parquet")
    groups = pq.ParquetFile(file).metadata
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= LARGE_ROWS_AT_ONCE
    assert saved.selectExpr("sum(size(numbers))", "count(DISTINCT id)").first() == (30_000, 30)
