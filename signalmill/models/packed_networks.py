"""Train a feed-forward classifier on a large dataset that is cached once as packed matrices.

Each task sums the gradients of its blocks using native matrix products, and Spark aggregates the partial sums. The
loss, initial weights and L-BFGS steps match ``MultilayerPerceptronClassifier``, and the result is its model type.
Blocks are stored and multiplied in single precision; sums across blocks and optimiser steps use double precision.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, lit

from signalmill.functions.columns import alias_columns
from signalmill.models.quasi_newton import direction
from signalmill.operators.linalg import to_matrix

# Small enough for a block's activations to fit in the CPU cache.
_BLOCK_ROWS = 512
_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 10
# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_SUFFICIENT_GAIN, _FLAT_ENOUGH = 1e-4, 0.9


def packed(df: DataFrame, estimator: MultilayerPerceptronClassifier) -> DataFrame:
    """Pack rows into binary blocks of ``labels`` and ``inputs``.

    Spark ML averages the loss within each stack of ``blockSize`` rows and then across stacks. To match it, ``share``
    weights each row by the inverse of its stack size.
    """
    num_features = estimator.getLayers()[0]
    stack_size = estimator.getBlockSize()

    def to_blocks(batch: pa.RecordBatch, stack_rows: int) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            inputs = to_matrix(block["features"], num_features, np.float32)
            labels = block["label"].to_numpy()
            yield pa.record_batch(
                {
                    "labels": [labels.tobytes()],
                    "inputs": [inputs.tobytes()],
                    "share": [1 / stack_rows],
                }
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = []
        for batch in batches:
            batch = pa.concat_batches([*remainder, batch])
            aligned_rows = len(batch) // stack_size * stack_size
            remainder = [batch.slice(aligned_rows)]
            yield from to_blocks(batch.slice(0, aligned_rows), stack_size)
        for batch in remainder:
            yield from to_blocks(batch, len(batch))

    arrays_df = df.select(
        *alias_columns(
            label=col("label").cast("int"), features=vector_to_array("features")
        )
    )
    return arrays_df.mapInArrow(
        pack_partition, "labels binary, inputs binary, share double"
    )


def _unpack_layers(weights: np.ndarray, layer_sizes: Sequence[int]) -> list[np.ndarray]:
    """Return a view of each layer's weight matrix, with one row per input and a final row of biases."""
    shapes = [
        (num_inputs + 1, num_outputs)
        for num_inputs, num_outputs in pairwise(layer_sizes)
    ]
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    return [
        chunk.reshape(shape)
        for chunk, shape in zip(np.split(weights, end_offsets), shapes)
    ]


def _backpropagate(
    inputs: np.ndarray,
    labels: np.ndarray,
    row_weight: float,
    layers: list[np.ndarray],
    gradients: list[np.ndarray],
) -> float:
    """Return the total log loss scaled by ``row_weight``, and add its gradient to ``gradients`` in place."""
    activations = [inputs]
    for layer in layers[:-1]:
        activation = activations[-1] @ layer[:-1]
        np.subtract(-layer[-1], activation, out=activation)
        with np.errstate(over="ignore"):
            np.exp(activation, out=activation)
        activation += 1
        activations.append(np.divide(1, activation, out=activation))
    logits = layers[-1][:-1].T @ activations[-1].T + layers[-1][-1:].T
    label_idx = (labels, np.arange(len(labels)))
    logits -= logits.max(axis=0)
    deltas = np.exp(logits)
    exp_sums = deltas.sum(axis=0)
    deltas *= row_weight / exp_sums
    deltas[label_idx] -= row_weight
    deltas = deltas.T
    for layer_idx, activation in reversed(list(enumerate(activations))):
        gradients[layer_idx][:-1] += activation.T @ deltas
        gradients[layer_idx][-1] += np.ones(len(deltas), deltas.dtype) @ deltas
        if layer_idx:
            deltas = deltas @ layers[layer_idx][:-1].T
            deltas *= activation
            deltas *= np.subtract(1, activation, out=activation)
    return row_weight * (np.log(exp_sums) - logits[label_idx]).sum(dtype=np.float64)


def _loss_and_gradient(
    blocks_df: DataFrame, layer_sizes: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights) + 2)
        layers = _unpack_layers(weights.astype(np.float32), layer_sizes)
        gradients = _unpack_layers(sums, layer_sizes)
        for labels, inputs, row_weight in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            labels = np.frombuffer(labels.as_buffer(), np.int32)
            row_weight = row_weight.as_py()
            inputs = np.frombuffer(inputs.as_buffer(), np.float32).reshape(
                len(labels), -1
            )
            sums[-2] += _backpropagate(inputs, labels, row_weight, layers, gradients)
            sums[-1] += row_weight * len(labels)
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    totals = (
        blocks_df.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    sums = totals.sort_by("cell").column(1).to_numpy()
    return sums[-2] / sums[-1], sums[:-2] / sums[-1]


type Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class _LineSearchTrial:
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def _interpolate_cubic(*endpoints: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic through two trials, clipped to the middle 80% of the interval."""
    lower, upper = sorted(endpoints, key=lambda trial: trial.length)
    span = upper.length - lower.length
    d1 = lower.slope + upper.slope - 3 * (upper.loss - lower.loss) / span
    d2 = np.sqrt(max(d1 * d1 - lower.slope * upper.slope, 0))
    return upper.length - span * np.clip(
        (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2), 0.1, 0.9
    )


def _wolfe_line_search(
    loss_fn: Loss,
    weights: np.ndarray,
    search_dir: np.ndarray,
    start: _LineSearchTrial,
    step_size: float,
) -> _LineSearchTrial | None:
    """Find a step that meets the strong Wolfe conditions, or return None (Nocedal and Wright, algorithms 3.5, 3.6)."""
    low = start
    high = None
    remaining_trials = _MAX_LINE_SEARCH_TRIALS
    while remaining_trials:
        loss, gradient = loss_fn(weights + step_size * search_dir)
        trial = _LineSearchTrial(step_size, loss, gradient @ search_dir, gradient)
        was_unbracketed = high is None
        if not (
            loss <= start.loss + _SUFFICIENT_GAIN * step_size * start.slope
            and loss < low.loss
        ):
            high = trial
        elif abs(trial.slope) <= _FLAT_ENOUGH * abs(start.slope):
            return trial
        elif trial.slope * (1 if was_unbracketed else high.length - low.length) >= 0:
            low, high = trial, low
        else:
            low = trial
        remaining_trials = (
            _MAX_LINE_SEARCH_TRIALS
            if was_unbracketed and high
            else remaining_trials - 1
        )
        step_size = _interpolate_cubic(low, high) if high else 1.5 * step_size
    return None


def _minimize_lbfgs(
    loss_fn: Loss, weights: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS for up to ``max_steps`` steps. A failed line search is retried once with steepest descent."""
    (loss, gradient), history, losses = loss_fn(weights), [], [math.inf]
    while (
        len(losses) <= max_steps
        and min(np.linalg.norm(gradient), max(losses[-_LOSS_HISTORY_SIZE:]) - loss)
        > tolerance
    ):
        basis = np.array([*history, gradient])
        search_dir = direction(basis @ basis.T) @ basis
        step_size = 1.0 if len(losses) > 1 else 1 / np.linalg.norm(search_dir)
        trial = _wolfe_line_search(
            loss_fn,
            weights,
            search_dir,
            _LineSearchTrial(0.0, loss, gradient @ search_dir, gradient),
            step_size,
        )
        if trial:
            history = [*history, trial.length * search_dir, trial.gradient - gradient][
                -2 * _LBFGS_HISTORY_SIZE :
            ]
            weights = weights + trial.length * search_dir
            loss = trial.loss
            gradient = trial.gradient
            losses.append(loss)
        elif history:
            history = []
        else:
            break
    return weights


def fit_packed(
    estimator: MultilayerPerceptronClassifier, blocks_df: DataFrame
) -> MultilayerPerceptronClassificationModel:
    """Fit ``estimator`` on cached :func:`packed` blocks, equivalent to fitting it on the original rows."""
    layer_sizes = estimator.getLayers()
    zero_vector = array_to_vector(array_repeat(lit(0.0), layer_sizes[0]))
    # Fitting for zero iterations learns nothing from the dummy row and returns a model with the initial weights.
    dummy_df = blocks_df.sparkSession.range(0, 1, 1, 1).select(
        *alias_columns(label="id", features=zero_vector)
    )
    noop_estimator = estimator.copy()
    initial_weights = noop_estimator.setMaxIter(0).fit(dummy_df).weights.toArray()
    stopping_criteria = estimator.getMaxIter(), estimator.getTol()
    weights = _minimize_lbfgs(
        lambda w: _loss_and_gradient(blocks_df, layer_sizes, w),
        initial_weights,
        *stopping_criteria,
    )
    return noop_estimator.setInitialWeights(weights).fit(dummy_df)
