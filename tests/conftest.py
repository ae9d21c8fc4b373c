"""Shared fixtures: the Spark session and a synthetic patient feature matrix."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortweave.session import build_session
from tests.support import PatientFrames


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spark_only_folder(spark, tmp_path):
    """Return a ViewFS URI that resolves only through the session's Hadoop config, and its local directory."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data", tmp_path


@pytest.fixture(scope="session")
def patients(tmp_path_factory) -> PatientFrames:
    """Build a synthetic patient matrix in which gene features and one serum level predict the label.

    It includes nulls, NaN, infinities, a constant feature, a row with all features missing, unlabeled rows and a group
    of rows with duplicate features.
    """
    rng, n = np.random.default_rng(7), 420
    label = (rng.random(n) < 0.4).astype(int)
    values = {
        f"gene_{i:02d}": rng.normal(size=n) + label * max(1.6 - i / 6, 0)
        for i in range(1, 21)
    }
    values |= {
        "pathway_1": np.full(n, 0.1),
        "snp_01": rng.choice([0, 1.2], n),
        "snp_02": rng.choice([0, -0.7], n),
    }
    values |= {
        "env_aqi": rng.normal(1e6, 30, n),
        "serum_crp": np.exp(rng.normal(4, 0.4, n) + label / 3),
    }
    features = pd.DataFrame(values).mask(rng.random((n, len(values))) < 0.04)
    features.iloc[5] = np.nan
    features.iloc[6, 0], features.iloc[7, 1] = np.inf, -np.inf
    duplicate_indices = np.flatnonzero(label)[10:19]
    features.iloc[duplicate_indices] = features.iloc[duplicate_indices[0]].to_numpy()

    columns = {
        "patient_id": [f"PT{i:05d}" for i in rng.permutation(n)],
        "sample_id": [f"S{i % 400:04d}" for i in range(n)],
        "dataset": [f"D{i % 7}" for i in range(n)],
        "cohort_role": ["validation" if i % 4 == 3 else "train" for i in range(n)],
        "city": [None if i % 9 == 0 else f"Town {i % 5}" for i in range(n)],
        "sample_year": pa.array(
            [None if i % 11 == 0 else 2015 + i % 6 for i in range(n)], pa.int32()
        ),
        "label_binary": pa.array(
            [None if i >= n - 8 else int(label[i]) for i in range(n)], pa.int32()
        ),
        **{
            name: pa.array(features[name].to_numpy(), from_pandas=i % 2 == 0)
            for i, name in enumerate(features)
        },
    }
    patients_dir = tmp_path_factory.mktemp("patients")
    pq.write_table(pa.table(columns), patients_dir / "patient_features.parquet")
    return PatientFrames.load(str(patients_dir))
