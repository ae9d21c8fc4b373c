"""Write and log job reports: metrics in ``report.json`` and tables under ``reports/``."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortweave import filesystem
from cohortweave.sources.tables import write_csv

logger = logging.getLogger("cohortweave")


def write_report_metrics(
    spark: SparkSession, out_dir: str, metrics: Mapping[str, Any]
) -> None:
    """Write a job's counts and summary metrics to ``<out_dir>/report.json``."""
    filesystem.write_json(spark, f"{out_dir}/report.json", dict(metrics))
    logger.info("%s: %s", out_dir, dict(metrics))


def write_report_table(df: DataFrame, out_dir: str, name: str) -> int:
    """Write a variable-length report as CSV to ``<out_dir>/reports/<name>`` and return its row count."""
    folder = f"{out_dir}/reports/{name}"
    n_rows = write_csv(df, folder)
    logger.info("%s: %d rows", folder, n_rows)
    return n_rows


def write_problem_report(df: DataFrame, out_dir: str, name: str) -> int:
    """Like :func:`write_report_table`, but log a warning if the report is not empty."""
    n_rows = write_report_table(df, out_dir, name)
    if n_rows:
        logger.warning(
            "%s: %d, listed in %s/reports/%s",
            name.replace("_", " "),
            n_rows,
            out_dir,
            name,
        )
    return n_rows
