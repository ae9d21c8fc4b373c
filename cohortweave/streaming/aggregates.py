"""Running aggregates stored in keyed tables: probe moments, annual air quality means and current serum panels.

Each is a streaming aggregation in update mode, so a micro-batch is partially aggregated before the shuffle and only
changed keys are upserted. No watermark is set, because late data must always be counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, var_samp, year
from pyspark.sql.streaming import StreamingQuery

from cohortweave.functions.numeric import finite
from cohortweave.operators.environment import aggregate_annual_air
from cohortweave.operators.serum import current_panels
from cohortweave.sources.ledger import KeyedTable
from cohortweave.sources.tables import SCHEMAS
from cohortweave.streaming import feeds


@dataclass(frozen=True)
class RunningAggregate:
    """A streaming aggregation that applies ``aggregate`` to input with ``schema``, producing one row per ``keys``."""

    schema: str
    keys: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, out_dir: str) -> KeyedTable:
        """Return the output table that holds the current result."""
        return KeyedTable(spark, f"{out_dir}/table", self.keys)

    def start(
        self,
        spark: SparkSession,
        input_dir: str,
        out_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that aggregates new Parquet files in ``input_dir`` and upserts into the output table."""
        writer = self.aggregate(
            feeds.read_parquet_stream(spark, input_dir, self.schema)
        ).writeStream.outputMode("update")
        return feeds.start(
            writer.foreachBatch(self.table(spark, out_dir).upsert),
            out_dir,
            trigger_interval,
        )


def _aggregate_probe_moments(cells: DataFrame) -> DataFrame:
    intensity = finite("intensity")
    return cells.groupBy("dataset", "probe_id").agg(
        count(intensity).alias("n_values"),
        count_if(intensity.isNull()).alias("n_missing"),
        avg(intensity).alias("mean_intensity"),
        var_samp(intensity).alias("probe_variance"),
        F.max(intensity).alias("max_intensity"),
    )


def _aggregate_air_means(readings: DataFrame, lookups: DataFrame) -> DataFrame:
    return aggregate_annual_air(
        readings,
        lookups,
        count_if(year("received_at") > year("reading_date")).alias("n_late"),
    )


def _deduplicate_panel_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["panel_id"], return_index=True)[1])


def _aggregate_current_panels(panels: DataFrame) -> DataFrame:
    # Streaming deduplication has no map-side step, so drop duplicates within each Arrow batch before the shuffle
    # to limit skew from frequently resent panels.
    locally_deduplicated = panels.mapInArrow(_deduplicate_panel_batches, panels.schema)
    return current_panels(
        locally_deduplicated.dropDuplicates(["panel_id"]), n_panels=count("*")
    )


def build_probe_moments_aggregate() -> RunningAggregate:
    """Build the aggregate of intensity count, mean, sample variance and maximum. State is one row per cohort probe."""
    return RunningAggregate(
        SCHEMAS["expression_cells"], ("dataset", "probe_id"), _aggregate_probe_moments
    )


def build_air_means_aggregate(lookups: DataFrame) -> RunningAggregate:
    """Build the aggregate of annual air quality means per city and the count of readings received in a later year.

    State is one row per city and year.
    """
    return RunningAggregate(
        SCHEMAS["air_quality"],
        ("city", "obs_year"),
        partial(_aggregate_air_means, lookups=lookups),
    )


def build_serum_panels_aggregate() -> RunningAggregate:
    """Build the aggregate of each sample's current panel and panel count.

    State also holds every panel ID, to deduplicate resent panels.
    """
    return RunningAggregate(
        SCHEMAS["serum_panels"], ("sample_id",), _aggregate_current_panels
    )
