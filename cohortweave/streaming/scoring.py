"""Score incoming patient records with a saved classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortweave.operators.classification import Classifier
from cohortweave.operators.features import FeatureTable
from cohortweave.streaming import feeds


def start_scoring(
    spark: SparkSession,
    classifier: Classifier,
    input_dir: str,
    schema: StructType,
    out_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each patient row that arrives in ``input_dir`` and append the score and metadata to the output table.

    Feature columns are selected by the names used in training. Spark's file sink keeps a commit log, so each patient
    is scored exactly once.
    """
    feature_names = [summary.feature for summary in classifier.stats.features]
    scores = classifier.predict(
        FeatureTable.from_columns(
            feeds.read_parquet_stream(spark, input_dir, schema), feature_names
        )
    )
    return feeds.start(
        scores.writeStream.format("parquet").option("path", f"{out_dir}/table"),
        out_dir,
        trigger_interval,
    )


def read_committed_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all committed scores."""
    return spark.read.parquet(f"{out_dir}/table")
