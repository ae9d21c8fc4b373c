"""Job that learns an embedding of the patients' fused features and writes it for downstream feature selection."""

from __future__ import annotations

from pyspark.sql.functions import col

from cohortweave.operators.encoder import Encoder
from cohortweave.operators.features import LABEL, FeatureTable
from cohortweave.operators.metrics import held_out_figures
from cohortweave.sources.reports import write_report_metrics
from cohortweave.sources.tables import WriteResult, write_table


def build_embeddings(
    patients: FeatureTable, out_dir: str, encoder: Encoder = Encoder()
) -> WriteResult:
    """Train the encoder on the training cohorts and write all patients' embeddings, partitioned by ``cohort_role``.

    Also saves the ``model`` for use on new data and reports its metrics on the validation patients.
    """
    model = encoder.train(patients.in_role("train"))
    model.save(patients.spark, f"{out_dir}/model")
    all_patients = patients.with_rows(
        patients.rows.select(patients.key, "cohort_role", LABEL, "features")
    )
    result = write_table(
        model.embed(all_patients), f"{out_dir}/table", partition_by="cohort_role"
    )
    validation_metrics = held_out_figures(
        result.read().where(col("cohort_role") == "validation")
    )
    training_metrics = {
        "n_training_rows": model.stats.n_rows,
        "n_iterations": model.n_iterations,
    }
    write_report_metrics(patients.spark, out_dir, training_metrics | validation_metrics)
    return result
