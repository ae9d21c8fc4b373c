"""Job that fits a binary threshold classifier for each feature and evaluates it on held-out studies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, when

from cohortweave.execution import stage
from cohortweave.operators.confusion import Bootstrap
from cohortweave.operators.cutoffs import apply_cutoffs, find_best_cutoffs
from cohortweave.operators.features import LABEL, FeatureTable
from cohortweave.operators.reshape import to_long
from cohortweave.operators.selection import join_feature_names
from cohortweave.sources.tables import WriteResult, write_table


@dataclass(frozen=True)
class CutoffTests:
    """Feature ``cutoffs``, keyed by ``index`` and fitted on the training cohorts, and the ``held_out`` patients."""

    cutoffs: DataFrame
    held_out: FeatureTable

    @classmethod
    def learn(cls, patients: FeatureTable) -> CutoffTests:
        """Fit the cut-offs on the training patients only, so that no held-out data leaks into them."""
        cutoffs = find_best_cutoffs(
            to_long(patients.in_role("train").rows, [LABEL]), "value", ["index"]
        )
        return cls(stage(cutoffs, "cutoffs"), patients.in_role("validation").labelled())

    def _verdicts(self, *metadata_cols: str) -> DataFrame:
        return apply_cutoffs(
            to_long(self.held_out.rows, [LABEL, *metadata_cols]),
            self.cutoffs,
            "value",
            ["index"],
        )

    def summary(self) -> DataFrame:
        """Return each feature's cut-off with its training and held-out sensitivity and specificity (null if none)."""
        is_correct = (col("prediction") == col(LABEL)).cast("double")
        label_by_metric = {"sensitivity": 1, "specificity": 0}
        held_out_metrics = (
            self._verdicts()
            .groupBy("index")
            .agg(
                count("*").alias("n_held_out"),
                *[
                    avg(when(col(LABEL) == label, is_correct)).alias(name)
                    for name, label in label_by_metric.items()
                ],
            )
        )
        train_metrics = self.cutoffs.withColumnsRenamed(
            {name: f"train_{name}" for name in label_by_metric}
        )
        summary_df = join_feature_names(
            self.held_out, train_metrics.join(held_out_metrics, "index", "left")
        )
        return summary_df.fillna({"n_held_out": 0}).drop("index")

    def intervals(
        self, bootstrap: Bootstrap = Bootstrap(), cluster_col: str = "dataset"
    ) -> DataFrame:
        """Return held-out metrics with cluster-bootstrap intervals for each test that applies to any patient."""
        intervals_df = bootstrap.intervals(
            self._verdicts(cluster_col), cluster_col, by=["index"]
        )
        return intervals_df.select(
            self.held_out.catalogue.name_at("index").alias("feature"),
            *intervals_df.columns[1:],
        )


def build_cutoff_tests(
    patients: FeatureTable, out_dir: str, bootstrap: Bootstrap = Bootstrap()
) -> WriteResult:
    """Write the per-feature test summary to ``table`` and the confidence intervals of its metrics to ``intervals``."""
    tests = CutoffTests.learn(patients)
    write_table(tests.intervals(bootstrap), f"{out_dir}/intervals")
    return write_table(tests.summary(), f"{out_dir}/table")
