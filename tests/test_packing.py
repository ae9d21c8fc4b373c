"""Tests that packing reduces the row count and round-trips synthetic rows without loss."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from cohortweave.operators import expression
from cohortweave.operators.packing import join_packed, pack
from tests.support import assert_rows
from tests.test_expression import make_measurements


@pytest.mark.parametrize("gather_by", [None, "cohort"])
def test_packed_join_matches_plain_join(spark, gather_by):
    columns = (
        "string(id DIV 500) AS cohort",
        "nullif(id % 7, 3) AS gene",
        "double(nullif(id % 5, 0)) AS level",
    )
    long_df = spark.range(2000, numPartitions=2).selectExpr(*columns)
    join_keys = ["cohort", "gene"]
    right_df = spark.range(40).selectExpr(
        "string(id % 3) AS cohort", "nullif(id % 7, 3) AS gene", "id AS mean"
    )
    assert Counter(
        join_packed(long_df, right_df, join_keys, gather_by).collect()
    ) == Counter(long_df.join(right_df, join_keys).collect())
    assert (
        pack(long_df, join_keys).count() == 28
        and pack(long_df.where("level > 9"), join_keys).isEmpty()
    )


def test_gene_levels_from_shuffled_cells_are_partitioned_by_cohort(spark, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    measurements = make_measurements(
        spark, {name: {"g": range(9), "h": range(9)} for name in "AB"}
    )
    cells = measurements.cells.union(
        measurements.cells.withColumn("intensity", col("intensity") + 1)
    ).repartition(5)
    levels = expression.compute_gene_levels(
        expression.Measurements(cells, measurements.annotation, measurements.samples)
    )
    expected = [
        (f"{name}{i}", gene, name, i + 0.5, 2)
        for name in "AB"
        for i in range(9)
        for gene in "gh"
    ]
    assert_rows(levels, expected)
    assert levels.select("dataset", spark_partition_id()).distinct().count() == 2
