"""Test wide training sets that are kept sparse and densified only on write."""

import pyarrow.parquet as pq
import pytest
from cohortweave.sources.tables import write_table


def test_wide_rows_are_written_in_small_row_groups(spark, tmp_path):
    wide_df = spark.range(300, numPartitions=1).selectExpr(
        "array_repeat(double(id), 20000) AS features"
    )
    write_table(wide_df, f"{tmp_path}/table", values_per_row=20_000)
    metadata = pq.read_metadata(next(tmp_path.glob("table/*.parquet")))
    assert [metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)] == [
        104,
        104,
        92,
    ]
