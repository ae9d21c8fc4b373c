"""A small character-level CNN, implemented in NumPy, that scores a candidate secret in its context.

Characters are embedded, convolved, max- and mean-pooled, and passed through one hidden layer to produce a logit.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHARS_BEFORE = 28
CHARS_INSIDE = 44
CHARS_AFTER = 8
CANDIDATE_PREFIX_CHARS = 8
WINDOW_WIDTH = CHARS_BEFORE + CHARS_INSIDE + CHARS_AFTER

# Symbols are ASCII codes, with 0 for padding and 127 for non-ASCII characters. They are offset by 128 inside the
# candidate and by 256 after it.
_N_SYMBOLS = 384
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 48
_HIDDEN = 32
_INFERENCE_BATCH_SIZE = 512

Finding = tuple[str, str, str]


def _encode_chars(text: str) -> np.ndarray:
    return np.clip(np.frombuffer(text.encode("utf-32-le"), "<u4"), 1, 127).astype(
        np.uint16
    )


def encode_windows(findings: Iterable[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Encode (before, candidate, after) tuples as fixed-width windows, and return them with each one's finding index.

    A long candidate is split across several windows so that none of it is truncated. Each window repeats the context
    and the candidate's prefix, which can distinguish a token from a checksum.
    """
    windows = []
    finding_indices = []
    stride = CHARS_INSIDE - CANDIDATE_PREFIX_CHARS
    for finding_index, (before, candidate, after) in enumerate(findings):
        left = _encode_chars(before[-CHARS_BEFORE:])
        right = _encode_chars(after[:CHARS_AFTER]) + 256
        prefix = _encode_chars(candidate[:CANDIDATE_PREFIX_CHARS]) + 128
        rest = _encode_chars(candidate[CANDIDATE_PREFIX_CHARS:]) + 128
        last_start = max(len(rest) - stride, 0)
        for start in (*range(0, last_start, stride), last_start):
            symbols = np.concatenate(
                [left, prefix, rest[start : start + stride], right]
            )
            windows.append(
                (bytes(2 * (CHARS_BEFORE - len(left))) + symbols.tobytes()).ljust(
                    2 * WINDOW_WIDTH, b"\0"
                )
            )
            finding_indices.append(finding_index)
    return np.frombuffer(b"".join(windows), np.uint16).reshape(
        -1, WINDOW_WIDTH
    ), np.array(finding_indices, np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class CharacterNetwork:
    """A character-level CNN with about ten thousand parameters, stored as weight arrays keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharacterNetwork:
        """Create a network with random weights, scaled by each layer's fan-in (He initialization)."""
        layer_shapes = {
            "filters": (_KERNEL * _EMBEDDING, _FILTERS),
            "hidden": (2 * _FILTERS, _HIDDEN),
            "output": (_HIDDEN, 1),
        }
        weights = {"embedding": rng.normal(0, 0.3, (_N_SYMBOLS, _EMBEDDING))}
        for name, (n_in, n_out) in layer_shapes.items():
            weights |= {
                name: rng.normal(0, np.sqrt(2 / n_in), (n_in, n_out)),
                f"{name}_bias": np.zeros(n_out),
            }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        embedded = w["embedding"][windows].reshape(len(windows), -1)
        patches = np.ascontiguousarray(
            sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[:, ::_EMBEDDING]
        )
        activations = np.maximum(patches @ w["filters"] + w["filters_bias"], 0)
        pooled = np.hstack([activations.max(axis=1), activations.mean(axis=1)])
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        return (
            patches,
            activations,
            pooled,
            hidden,
            (hidden @ w["output"] + w["output_bias"])[:, 0],
        )

    def frame_logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the logit of each encoded window."""
        starts = range(0, len(windows), _INFERENCE_BATCH_SIZE)
        return np.concatenate(
            [
                [],
                *(
                    self._forward(windows[start : start + _INFERENCE_BATCH_SIZE])[-1]
                    for start in starts
                ),
            ]
        )

    def logits(self, findings: list[Finding]) -> np.ndarray:
        """Return the maximum logit over the windows of each (before, candidate, after) tuple."""
        windows, finding_indices = encode_windows(findings)
        logits = np.full(len(findings), -np.inf)
        np.maximum.at(logits, finding_indices, self.frame_logits(windows))
        return logits

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean logistic loss with respect to each weight array."""
        w = self.weights
        patches, activations, pooled, hidden, logits = self._forward(windows)
        n_windows, n_positions, _ = activations.shape
        grad_output = ((sigmoid(logits) - labels) / n_windows)[:, None].astype(
            hidden.dtype
        )
        grad_hidden = grad_output @ w["output"].T * (hidden > 0)
        grad_max_pool, grad_mean_pool = np.hsplit(grad_hidden @ w["hidden"].T, 2)
        grad_conv = np.repeat(
            grad_mean_pool[:, None] / n_positions, n_positions, axis=1
        )
        grad_conv[
            np.arange(n_windows)[:, None],
            activations.argmax(axis=1),
            np.arange(_FILTERS),
        ] += grad_max_pool
        grad_conv *= activations > 0

        grad_embedded = np.zeros((n_windows, WINDOW_WIDTH, _EMBEDDING), hidden.dtype)
        for offset, kernel_slice in enumerate(np.vsplit(w["filters"], _KERNEL)):
            grad_embedded[:, offset : offset + n_positions] += (
                grad_conv @ kernel_slice.T
            )
        grads_by_dim = grad_embedded.reshape(-1, _EMBEDDING).T
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(windows.ravel(), grad, _N_SYMBOLS)
                    for grad in grads_by_dim
                ]
            ),
            "filters": (patches.transpose(0, 2, 1) @ grad_conv).sum(axis=0),
            "filters_bias": grad_conv.sum(axis=(0, 1)),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_output,
            "output_bias": grad_output.sum(axis=0),
        }

    @classmethod
    def fit(
        cls,
        findings: list[Finding],
        labels: np.ndarray,
        seed: int,
        n_epochs: int,
        batch_size: int = 48,
    ) -> CharacterNetwork:
        """Train with Adam (Kingma and Ba 2015), decaying the learning rate to zero. Each epoch covers all findings."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        windows, finding_indices = encode_windows(findings)
        first_moments = dict.fromkeys(network.weights, 0.0)
        second_moments = dict.fromkeys(network.weights, 0.0)
        order = np.concatenate([rng.permutation(len(windows)) for _ in range(n_epochs)])
        n_steps = -(-len(order) // batch_size)
        for step, batch in enumerate(np.array_split(order, n_steps), start=1):
            step_size = (
                0.015
                * (1 - (step - 1) / n_steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in network.gradients(
                windows[batch], labels[finding_indices[batch]]
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                network.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return network
