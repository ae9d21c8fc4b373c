"""Detect and redact secrets using fixed rules and a character-level network that scores other candidates in context."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    exists,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    when,
    xxhash64,
)

from cohortweave import filesystem
from cohortweave.errors import UnusableDataError
from cohortweave.functions.arrays import prevent_inlining
from cohortweave.llm.batches import map_texts
from cohortweave.llm.columns import (
    complement_spans,
    let,
    merge_spans,
    named,
    unique_column_name,
    substrings,
    text_of,
)
from cohortweave.llm.secret_network import (
    CHARS_AFTER,
    CHARS_BEFORE,
    CharacterNetwork,
    sigmoid,
)
from cohortweave.llm.secret_patterns import LEARNED, find_candidates
from cohortweave.llm.staging import materialize_with_metrics
from cohortweave.operators.sampling import sample_without_replacement

# Logits are clipped and quantized so that their histogram has at most 1,281 bins, regardless of row count.
_LOGIT_STEP, _LOGIT_LIMIT = 1 / 16, 40
_CONTEXT_COLUMNS = ("before", "candidate", "after")
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            "start": "int32",
            "end": "int32",
            "confidence": "float64",
            "match_start": "int32",
        }
    )
)


def _quantize_logits(logits: np.ndarray) -> np.ndarray:
    return (
        np.floor(np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT) / _LOGIT_STEP)
        * _LOGIT_STEP
    )


def fit_calibration(
    logits: np.ndarray, n_positive: np.ndarray, n_negative: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling (Platt 1999) to a histogram of labelled logits and return the slope and intercept."""
    counts = n_positive + n_negative
    targets = n_positive * (n_positive.sum() + 1) / (
        n_positive.sum() + 2
    ) + n_negative / (n_negative.sum() + 2)
    features = np.column_stack([logits, np.ones(len(logits))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ coefs)
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, features.T @ (counts * probs - targets))
    return float(coefs[0]), float(coefs[1])


def choose_threshold(
    n_positive: np.ndarray, n_negative: np.ndarray, min_recall: float
) -> int:
    """Return the threshold bin that minimizes errors subject to ``min_recall``. Bins must be in ascending logit order."""
    false_negatives = np.cumsum(n_positive) - n_positive
    false_positives = np.cumsum(n_negative[::-1])[::-1]
    return int(
        np.where(
            n_positive.sum() - false_negatives >= min_recall * n_positive.sum(),
            false_negatives + false_positives,
            np.inf,
        ).argmin()
    )


@dataclass(frozen=True)
class SecretDetector:
    """A trained network with its calibration parameters, logit ``threshold`` and holdout metrics."""

    network: CharacterNetwork
    slope: float
    intercept: float
    threshold: float
    recall: float
    precision: float

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        *,
        min_recall: float = 0.98,
        max_training_rows: int = 12_000,
        n_epochs: int = 4,
        seed: int = 0,
    ) -> SecretDetector:
        """Train on labelled findings with columns ``before``, ``candidate``, ``after`` and ``is_secret``.

        A third of the candidates are held out by hash. The network trains for ``n_epochs`` on at most
        ``max_training_rows`` of the rest. The full holdout set is then scored in Spark to fit the calibration and
        threshold. A secret with no candidate is one that no pattern matches: it is missed at any threshold and lowers
        the reported recall. Null context is treated as empty, and unlabelled rows are ignored. The training and holdout
        sets must each contain both classes.
        """
        labelled = findings.where(col("is_secret").isNotNull())
        labelled = labelled.select(
            *[make_valid_utf8(text_of(name)).alias(name) for name in _CONTEXT_COLUMNS],
            "is_secret",
        )
        is_holdout = pmod(xxhash64(lit(seed), "candidate"), lit(3)) == 0
        has_candidate = col("candidate") != ""
        metrics = count_if(has_candidate & ~is_holdout), avg(
            when(col("is_secret"), has_candidate.cast("int"))
        )
        labelled, n_train, candidate_recall = materialize_with_metrics(
            labelled, "labelled-findings", *metrics
        )
        labelled = labelled.where(has_candidate)
        train_df = labelled.where(~is_holdout).withColumn(
            "row_hash", xxhash64(*labelled.columns)
        )
        sample = sample_without_replacement(
            train_df, n_train, max_training_rows, "row_hash", "training", seed
        ).collect()
        labels = np.array([row.is_secret for row in sample], np.float32)
        if len(set(labels)) < 2:
            raise UnusableDataError("training needs both secrets and harmless findings")
        network = CharacterNetwork.fit(
            [tuple(row[:3]) for row in sample], labels, seed, n_epochs
        )

        def score_batches(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for columns in batches:
                yield pa.array(
                    _quantize_logits(
                        network.logits(
                            list(zip(*(column.to_pylist() for column in columns)))
                        )
                    )
                )

        scored = labelled.where(is_holdout).select(
            arrow_udf(score_batches, "double")(*_CONTEXT_COLUMNS).alias("logit"),
            "is_secret",
        )
        histogram = (
            scored.groupBy("logit")
            .agg(count_if("is_secret"), count_if(~col("is_secret")))
            .collect()
        )
        logits, n_positive, n_negative = (
            np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        if not n_positive.any() or not n_negative.any():
            raise UnusableDataError(
                "calibration needs both secrets and harmless findings"
            )
        threshold_bin = choose_threshold(n_positive, n_negative, min_recall)
        true_positives = float(n_positive[threshold_bin:].sum())
        false_positives = float(n_negative[threshold_bin:].sum())
        recall = candidate_recall * true_positives / float(n_positive.sum())
        precision = true_positives / (true_positives + false_positives)
        return cls(
            network,
            *fit_calibration(logits, n_positive, n_negative),
            float(logits[threshold_bin]),
            recall,
            precision,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector as a single JSON file so that later crawls use the same weights and threshold."""
        weights = {
            name: values.tolist() for name, values in self.network.weights.items()
        }
        filesystem.write_json(spark, path, vars(self) | {"network": weights})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretDetector:
        """Load a detector written by :meth:`save`."""
        state = filesystem.read_json(spark, path)
        weights = {
            name: np.array(values, np.float32)
            for name, values in state["network"].items()
        }
        return cls(**state | {"network": CharacterNetwork(weights)})

    def _scan_texts(self, texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        candidates = find_candidates(texts, values)
        contexts = [
            (
                text[max(start - CHARS_BEFORE, 0) : start],
                text[start:end],
                text[end : end + CHARS_AFTER],
            )
            for text, start, end in (
                (values[candidate.row], candidate.start, candidate.end)
                for candidate in candidates
            )
        ]
        logits = _quantize_logits(self.network.logits(contexts))
        secrets = [[] for _ in values]
        max_end = [0] * len(values)
        for candidate, logit, confidence in zip(
            candidates, logits, sigmoid(self.slope * logits + self.intercept)
        ):
            if (
                candidate.kind != LEARNED
                or logit >= self.threshold
                and candidate.end > max_end[candidate.row]
            ):
                secrets[candidate.row].append(
                    (
                        candidate.kind,
                        candidate.start,
                        candidate.end,
                        confidence,
                        candidate.match_start,
                    )
                )
                max_end[candidate.row] = max(max_end[candidate.row], candidate.end)
        return pa.array(secrets, _SECRETS_TYPE)

    def _secrets_in(self, text: Column) -> Column:
        secrets_type = "array<struct<kind:string,start:int,end:int,confidence:double,match_start:int>>"
        return map_texts(self._scan_texts, secrets_type, make_valid_utf8(text))

    def scan(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add a ``secrets`` array of ``kind``, ``start`` and ``end`` (in code points), and calibrated ``confidence``.

        Fixed-rule matches are always reported, regardless of the network's score; for an assignment, the span is the
        assigned value. The network adds spans of kind ``learned`` unless an earlier span covers them. Spans are sorted
        by start, then by rule order. Texts are scanned in full without a shuffle, and null text has no secrets.
        Empty input returns an empty result, and an existing ``secrets`` column is overwritten.

        ``match_start`` is the start of the whole assignment, including the name. For other kinds it equals ``start``.
        """
        return docs.withColumn("secrets", self._secrets_in(text_of(text_col)))

    def evaluate(self, examples: DataFrame) -> DataFrame:
        """Evaluate end to end on labelled texts, returning ``flagged_share`` per ``format`` and ``is_secret``.

        Each row's labelled value spans ``[start, end)`` of its ``text``. For secrets, ``flagged_share`` is the recall,
        counting only fully covered values; for non-secrets it is the false positive rate, counting any overlap.
        ``learned_share`` is the fraction of values that overlap a span added by the network rather than a fixed rule.
        """
        start, end = col("start"), col("end")

        def overlaps_value(span: Column) -> Column:
            return (span["start"] < end) & (start < span["end"])

        is_covered = exists(
            merge_spans(col("secrets")),
            lambda span: (span["start"] <= start) & (end <= span["end"]),
        )
        flags = {
            "flagged_share": when(col("is_secret"), is_covered).otherwise(
                exists("secrets", overlaps_value)
            ),
            "learned_share": exists(
                "secrets", lambda span: overlaps_value(span) & (span["kind"] == LEARNED)
            ),
        }
        by_format = (
            self.scan(examples).withColumns(flags).groupBy("format", "is_secret")
        )
        rates = [avg(col(name).cast("int")).alias(name) for name in flags]
        return by_format.agg(count("*").alias("n_values"), *rates)

    def redact(
        self, docs: DataFrame, mask: str = "[REDACTED]", *, text_col: str = "text"
    ) -> DataFrame:
        """Replace each merged secret span with ``mask``. Other text, nulls and other columns are unchanged."""
        text = text_of(text_col)
        secrets_col = unique_column_name(docs, "_secrets")
        clean_segments = let(
            merge_spans(col(secrets_col)),
            lambda spans: substrings(text, complement_spans(spans, length(text))),
        )
        redacted = when(
            size(secrets_col) > 0, array_join(clean_segments, mask)
        ).otherwise(named(text_col))
        return (
            docs.withColumn(secrets_col, prevent_inlining(self._secrets_in(text)))
            .withColumn(text_col, redacted)
            .drop(secrets_col)
        )
