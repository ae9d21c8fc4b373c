"""Job that fits a diagnostic panel on the training patients and explains its predictions for the held-out patients."""

from __future__ import annotations

from cohortweave.execution import run_concurrently
from cohortweave.operators.features import LABEL, FeatureTable
from cohortweave.operators.metrics import class_metrics, roc_auc
from cohortweave.operators.panel import DiagnosticPanel
from cohortweave.sources.reports import write_report_metrics
from cohortweave.sources.tables import WriteResult, write_table


def build_diagnostic_panel(patients: FeatureTable, out_dir: str) -> WriteResult:
    """Write predictions with explanations for the validation patients, save the ``model``, and report its metrics."""
    panel = DiagnosticPanel.train(patients.in_role("train"))
    panel.save(patients.spark, f"{out_dir}/model")
    held_out = patients.with_rows(
        patients.in_role("validation").rows.select(patients.key, LABEL, "features")
    )
    result = write_table(panel.explain(held_out), f"{out_dir}/table")
    class_row, auc_row = run_concurrently(
        patients.spark,
        class_metrics(result.read(), classes=[1]).first,
        roc_auc(result.read(), "probability").first,
    )
    metrics = {
        "precision": class_row.class_precision,
        "recall": class_row.class_recall,
        "f1": class_row.f1,
        "roc_auc": auc_row.roc_auc,
    }
    write_report_metrics(patients.spark, out_dir, {"panel": panel.features, **metrics})
    return result
