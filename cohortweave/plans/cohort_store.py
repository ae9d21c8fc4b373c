"""An incremental store of normalised cohorts that appends new releases without reprocessing existing cohorts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from cohortweave import filesystem
from cohortweave.execution import run_concurrently, stage
from cohortweave.operators import expression
from cohortweave.operators.blocks import StagedLevels
from cohortweave.operators.expression import TOP_GENES, Measurements
from cohortweave.sources.ledger import CommitLog
from cohortweave.sources.tables import create_local_df, write_by_cohort, write_table

_SCORES_SCHEMA = """
    sample_id string, gene string, dataset string, was_logged boolean, scaled_level double, z double, loaded_in_run int
"""
_COHORTS_SCHEMA = """
    dataset string, loaded_in_run int, n_samples bigint, n_genes bigint, n_values bigint, n_common_genes bigint
"""


@dataclass(frozen=True)
class CohortStore:
    """Z-scores of each cohort's most variable genes, partitioned as ``scores/loaded_in_run=<n>/dataset=<name>``.

    A run becomes visible once it is recorded in the commit log. Output from an uncommitted run is ignored, and the
    next run overwrites it. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    n_genes: int = TOP_GENES

    @property
    def _ledger(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)

    def _path(self, table_name: str, run_no: int) -> str:
        return f"{self.folder}/{table_name}/loaded_in_run={run_no}"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        paths = [self._path(table_name, int(name)) for name in self._ledger.names()]
        if not paths:
            return create_local_df(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.folder}/{table_name}")
            .parquet(*paths)
        )
        return df.select(*StructType.fromDDL(schema).names)

    def scores(self) -> DataFrame:
        """Return the stored z-scores. Filtering on ``dataset`` prunes the other cohorts' partitions."""
        return self._read("scores", _SCORES_SCHEMA)

    def cohorts(self) -> DataFrame:
        """Return one row per stored cohort with its run number, size, and the common gene count as of that run."""
        return self._read("cohorts", _COHORTS_SCHEMA)

    def _state(self) -> dict[str, Any]:
        commits = self._ledger.names()
        return (
            self._ledger.facts(commits[-1])
            if commits
            else {"run_no": 0, "n_cohorts": 0, "common_genes": []}
        )

    def common_genes(self) -> list[str]:
        """Return the sorted list of genes present in every stored cohort."""
        return self._state()["common_genes"]

    def append(self, measurements: Measurements) -> int:
        """Append the cohorts that are not already stored and return how many were added.

        Also rewrites ``common_genes.txt``. The list is updated incrementally from the previous list and new cohorts.
        """
        new_measurements = measurements.without_cohorts(self.cohorts())
        levels = expression.compute_packed_gene_levels(new_measurements)
        previous_state = self._state()
        n_added = (
            0
            if previous_state["run_no"] and not levels.n_levels
            else self._add(levels, previous_state)
        )
        genes_text = "".join(f"{gene}\n" for gene in self.common_genes())
        filesystem.write_text(self.spark, f"{self.folder}/common_genes.txt", genes_text)
        return n_added

    def _add(self, levels: StagedLevels, previous_state: dict[str, Any]) -> int:
        run_no = previous_state["run_no"] + 1
        top_genes = stage(
            expression.select_most_variable_genes(
                expression.compute_gene_statistics(levels.values()), self.n_genes
            ),
            "kept-genes",
        )
        common_genes = expression.get_shared_genes(top_genes)
        if previous_state["n_cohorts"]:
            common_genes = sorted(
                set(common_genes) & set(previous_state["common_genes"])
            )

        scores = expression.compute_packed_zscores(levels, top_genes)
        counts = expression.count_zscores(levels, top_genes)
        summary = counts.join(
            top_genes.groupBy("dataset").agg(count("*").alias("n_genes")), "dataset"
        )
        summary = summary.withColumn(
            "n_common_genes", lit(len(common_genes)).cast("bigint")
        )
        _, summary_result = run_concurrently(
            self.spark,
            lambda: write_by_cohort(scores, self._path("scores", run_no)),
            lambda: write_table(summary, self._path("cohorts", run_no)),
        )
        n_stored = previous_state["n_cohorts"] + summary_result.figures["n_rows"]
        self._ledger.record(
            f"{run_no:06d}",
            {"run_no": run_no, "n_cohorts": n_stored, "common_genes": common_genes},
        )
        return summary_result.figures["n_rows"]
