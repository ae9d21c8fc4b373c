"""Queries that backfill a stream from a full table in several batches, restarting the stream after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortweave.execution import new_scratch_path
from cohortweave.operators.classification import Classifier
from cohortweave.operators.features import LABEL, FeatureTable
from cohortweave.operators.learners import Forest
from cohortweave.sources.archive import describe_archived_files, restore_files
from cohortweave.sources.tables import StudyTables
from cohortweave.streaming import aggregates, scoring, series
from cohortweave.streaming.aggregates import RunningAggregate
from cohortweave.streaming.feeds import backfill, split_by_key, split_by_arrival_time


def _backfill_and_read(
    spark: SparkSession, running: RunningAggregate, deliveries: list[DataFrame]
) -> DataFrame:
    input_dir = new_scratch_path(spark, "inbox")
    out_dir = new_scratch_path(spark, "stream")
    backfill(deliveries, input_dir, lambda: running.start(spark, input_dir, out_dir))
    return running.table(spark, out_dir).read()


def stream_series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest series files as they arrive and summarize the loaded cells per sample."""
    archive = StudyTables(spark, data_dir)["source_lines"]
    out_dir = new_scratch_path(spark, "stream")
    input_files = describe_archived_files(
        archive, "series", new_scratch_path(spark, "inbox")
    )
    for batch in split_by_key(archive, "file_name"):
        restore_files(batch, "series", input_files.folder)
        if not input_files.is_empty():
            series.start_series_ingest(input_files, out_dir).awaitTermination()
    return series.summarize_samples(series.read_committed_cells(spark, out_dir))


def stream_probe_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each probe's count, mean, variance and maximum per cohort as samples arrive."""
    cells = StudyTables(spark, data_dir)["expression_cells"]
    return _backfill_and_read(
        spark,
        aggregates.build_probe_moments_aggregate(),
        split_by_key(cells, "sample_id"),
    )


def stream_annual_air_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute annual air quality means per city, accepting arbitrarily late readings."""
    tables = StudyTables(spark, data_dir)
    return _backfill_and_read(
        spark,
        aggregates.build_air_means_aggregate(tables["lookups"]),
        split_by_arrival_time(tables["air_quality"], "received_at"),
    )


def stream_serum_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sample's latest serum panel as new, late and duplicate panels arrive."""
    panels = StudyTables(spark, data_dir)["serum_panels"]
    return _backfill_and_read(
        spark,
        aggregates.build_serum_panels_aggregate(),
        split_by_arrival_time(panels, "received_at"),
    )


def stream_score_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest, then use it to score patients as they arrive."""
    patients = StudyTables(spark, data_dir)["patient_features"]
    input_dir = new_scratch_path(spark, "inbox")
    out_dir = new_scratch_path(spark, "stream")
    Classifier.train(
        FeatureTable.from_columns(patients).in_role("train"), Forest()
    ).save(spark, f"{out_dir}/model")
    classifier = Classifier.load(spark, f"{out_dir}/model")
    batches = split_by_key(patients, "patient_id")
    backfill(
        batches,
        input_dir,
        lambda: scoring.start_scoring(
            spark, classifier, input_dir, patients.schema, out_dir
        ),
    )
    return scoring.read_committed_scores(spark, out_dir).select(
        "patient_id", "cohort_role", LABEL, "probability", "prediction"
    )
