"""A neural encoder that maps patient features to a low-dimensional embedding, trained jointly with a classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from cohortweave import filesystem
from cohortweave.execution import run_concurrently
from cohortweave.functions.arrays import prevent_inlining
from cohortweave.functions.draws import DEFAULT_SEED
from cohortweave.functions.matrices import to_list_array, to_matrix
from cohortweave.operators.classification import standardized_for_fit
from cohortweave.operators.features import LABEL, FeatureTable
from cohortweave.operators.learners import MAX_TRAINING_ROWS, bounded, training_examples
from cohortweave.operators.sampling import split_stratified
from cohortweave.operators.scaling import FeatureStats

_MIN_ROWS_FOR_MODEL_SELECTION = 10


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _affine(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    """Apply an affine layer one input column at a time.

    A matrix product would round a row differently depending on its position in the batch.
    """
    outputs = np.tile(layer[-1], (len(inputs), 1))
    for column, weights in zip(inputs.T, layer):
        outputs += column[:, None] * weights
    return outputs


@dataclass(frozen=True)
class Encoder:
    """Sigmoid layers of the given ``widths`` followed by a linear classifier. The last hidden layer is the embedding.

    MLlib trains all layers jointly with log loss. It has no weight regularisation, so early stopping is used instead:
    the iteration count is the value in ``iterations`` with the lowest loss on a 20% validation split of the training
    rows. ``max_training_rows`` caps the training set size, as it does for the other learners.
    """

    widths: Sequence[int] = (32,)
    iterations: Sequence[int] = (5, 10, 20, 40, 80)
    max_training_rows: int | None = MAX_TRAINING_ROWS
    seed: int = DEFAULT_SEED

    def _network(
        self, n_inputs: int, n_iterations: int
    ) -> MultilayerPerceptronClassifier:
        return MultilayerPerceptronClassifier(
            layers=[n_inputs, *self.widths, 2],
            maxIter=n_iterations,
            seed=self.seed,
            featuresCol="vector",
            labelCol=LABEL,
        )

    def _best_iterations(self, table: FeatureTable, n_rows: int) -> int:
        if len(self.iterations) == 1 or n_rows < _MIN_ROWS_FOR_MODEL_SELECTION:
            return min(self.iterations)
        split = table.with_rows(
            split_stratified(table.rows, table.key, seed=self.seed)
        ).staged("encoder-split")
        is_train = col("subset") == "train"
        train_df, validation_df = (
            training_examples(split.where(mask), n_rows)
            for mask in (is_train, ~is_train)
        )

        def evaluate(n_iterations: int) -> float:
            # Copying drops the training summary, which references the session and would be serialised with every task.
            model = (
                self._network(len(table.catalogue), n_iterations).fit(train_df).copy()
            )
            evaluator = MulticlassClassificationEvaluator(
                labelCol=LABEL, metricName="logLoss"
            )
            return round(evaluator.evaluate(model.transform(validation_df)), 9)

        return min(
            zip(
                run_concurrently(
                    table.spark, *[partial(evaluate, n) for n in self.iterations]
                ),
                self.iterations,
            )
        )[1]

    def train(self, table: FeatureTable) -> EncoderModel:
        """Fit the feature scaling and the network on the labelled rows of ``table``."""
        stats = FeatureStats.fit(table.labelled())
        scaled = standardized_for_fit(table.labelled(), stats)
        scaled, n_rows = bounded(
            scaled, stats.n_rows, self.max_training_rows, self.seed
        )
        network = self._network(
            len(table.catalogue), self._best_iterations(scaled, n_rows)
        )
        weights = network.fit(training_examples(scaled, n_rows)).weights.toArray()
        layers = []
        for n_in, n_out in pairwise(network.getLayers()):
            layer, weights = np.split(weights, [(n_in + 1) * n_out])
            layers.append(layer.reshape(n_in + 1, n_out))
        return EncoderModel(stats, tuple(layers), network.getMaxIter())


@dataclass(frozen=True)
class EncoderModel:
    """A fitted :class:`Encoder`. Each matrix in ``layers`` has one row of weights per input, then a row of biases."""

    stats: FeatureStats
    layers: tuple[np.ndarray, ...]
    n_iterations: int

    def embed(self, table: FeatureTable) -> DataFrame:
        """Encode unscaled rows, returning their metadata, ``embedding``, ``probability`` of label 1 and ``prediction``.

        Identical features produce exactly the same results.
        """
        *hidden_layers, output_layer = self.layers

        @arrow_udf("embedding array<double>, probability double")
        def encode(features: pa.Array) -> pa.Array:
            values = to_matrix(features)
            for layer in hidden_layers:
                values = _sigmoid(_affine(values, layer))
            logit_0, logit_1 = _affine(values, output_layer).T
            embeddings = to_list_array(
                values.ravel(), np.full(len(values), values.shape[1])
            )
            return pa.StructArray.from_arrays(
                [embeddings, _sigmoid(logit_1 - logit_0)], ["embedding", "probability"]
            )

        scaled = standardized_for_fit(table, self.stats).with_features(
            prevent_inlining(col("features"))
        )
        encoded = scaled.rows.withColumn("features", encode("features")).select(
            *table.metadata, "features.*"
        )
        return encoded.withColumn("prediction", (col("probability") > 0.5).cast("int"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the feature statistics and network weights to ``folder``."""
        self.stats.save(spark, f"{folder}/statistics.json")
        network = {
            "layers": [layer.tolist() for layer in self.layers],
            "n_iterations": self.n_iterations,
        }
        filesystem.write_json(spark, f"{folder}/encoder.json", network)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> EncoderModel:
        """Load a model written by :meth:`save`."""
        stats = FeatureStats.load(spark, f"{folder}/statistics.json")
        network = filesystem.read_json(spark, f"{folder}/encoder.json")
        return cls(
            stats, tuple(map(np.array, network["layers"])), network["n_iterations"]
        )
