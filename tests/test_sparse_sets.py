"""Test sparse features and training sets against the dense representation of the same synthetic patients."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import isnotnull

from cohortweave import cli
from cohortweave.operators.selection import rank_features
from cohortweave.operators.sparse import ENTRIES_TYPE, SparseTable, make_sparse_block
from cohortweave.plans import training
from cohortweave.sources.tables import create_local_df
from tests.support import to_pandas_by_key, data_dir, make_feature_table, to_matrix

N_DENSE = 3


def make_sparse_table(spark, dense_values, labels, entries, width):
    """Build a ``SparseTable`` from one index-to-value dict per patient in ``entries`` (``None`` if not genotyped)."""
    table = make_feature_table(spark, dense_values, labels)
    entry_rows = [
        (f"p{i:04d}", None if row is None else sorted(row.items()))
        for i, row in enumerate(entries)
    ]
    blocks_df = create_local_df(
        spark, entry_rows, f"patient_id string, entries {ENTRIES_TYPE}"
    )
    blocks_df = blocks_df.select(
        "patient_id", make_sparse_block("entries", isnotnull("entries")).alias("sparse")
    )
    catalogue_df = spark.range(width).selectExpr(
        "id AS index", "concat('snp_', id) AS feature"
    )
    return SparseTable(
        table.with_rows(table.rows.join(blocks_df, "patient_id")),
        catalogue_df,
        width,
        "snp",
    ).staged("test")


@pytest.fixture(scope="module")
def twins(spark):
    """Return the same feature matrix as a ``(sparse, dense)`` pair of tables.

    The data covers common, rare, all-zero and constant variants, and patients without genotypes.
    """
    rng = np.random.default_rng(11)
    labels = [*(rng.random(195) < 0.35), *[None] * 5]
    dense_values = np.where(
        rng.random((200, N_DENSE)) < 0.05, np.nan, rng.normal(size=(200, N_DENSE))
    )
    variants = rng.integers(1, 3, (200, 40)) * rng.normal(size=40)
    variants *= rng.random((200, 40)) < np.geomspace(0.9, 0.003, 40)
    variants[:, 7], variants[:, 8], variants[rng.random(200) < 0.1] = 0, 0.3, np.nan
    entries = [
        None if np.isnan(row[0]) else {int(i): row[i] for i in np.flatnonzero(row)}
        for row in variants
    ]
    dense_table = make_feature_table(
        spark, np.hstack([dense_values, variants]), labels
    ).staged("test")
    return make_sparse_table(spark, dense_values, labels, entries, 40), dense_table


def assert_same_patients(actual_table, expected_table):
    actual = to_pandas_by_key(actual_table.rows)
    expected = to_pandas_by_key(expected_table.rows)
    pd.testing.assert_frame_equal(
        actual.drop(columns="features"),
        expected.drop(columns="features"),
        check_like=True,
    )
    assert (
        np.abs(to_matrix(actual.features) - to_matrix(expected.features)).max() < 1e-9
    )


def test_statistics_and_f_scores_include_implicit_zeros(twins):
    sparse, dense = twins
    values = to_matrix(to_pandas_by_key(dense.rows).features)[:, N_DENSE:]
    stats = to_pandas_by_key(sparse.statistics(), "index")
    assert stats["mean"].tolist() == pytest.approx(np.nanmean(values, axis=0))
    assert (
        stats.deviation.tolist() == pytest.approx(np.nanstd(values, axis=0))
        and not stats.deviation[[7, 8]].any()
    )
    expected = (
        to_pandas_by_key(rank_features(dense.labelled()), "index")
        .f_score[N_DENSE:]
        .reset_index(drop=True)
    )
    assert to_pandas_by_key(sparse.scores(), "index").f_score.tolist() == pytest.approx(
        expected.tolist(), nan_ok=True
    )
    assert sparse.strongest(4) == sorted(expected.round(6).nlargest(4).index)


@pytest.mark.parametrize(
    "job", [["logistic", "--sets"], ["sets", "--sparse", "--patients"]]
)
def test_rejects_input_without_sparse_features(spark, tmp_path, job):
    with pytest.raises(SystemExit, match="sparse"):
        cli.main([*job, str(tmp_path), "--out", str(tmp_path / "out")])
