"""Feed-forward classifiers trained with early stopping on a validation set."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, greatest, lit, log

from signalmill.models.packed_networks import fit_packed, packed
from signalmill.models.training import SEED
from signalmill.runtime import cached

# Below this row count, the startup overhead of Python tasks outweighs the speedup from packing.
MIN_PACKED_ROWS = 200_000
_MIN_PROBABILITY = 1e-15


@contextmanager
def _network_trainer(
    estimator: MultilayerPerceptronClassifier, rows: DataFrame
) -> Iterator[Callable[[int], MultilayerPerceptronClassificationModel]]:
    """Yield a function that fits the estimator for a given number of steps. Large inputs are packed and cached once."""
    if rows.count() < MIN_PACKED_ROWS:
        yield lambda steps: estimator.setMaxIter(steps).fit(rows)
    else:
        with cached(packed(rows, estimator)) as blocks_df:
            yield lambda steps: fit_packed(estimator.setMaxIter(steps), blocks_df)


def _log_loss(
    network: MultilayerPerceptronClassificationModel, rows: DataFrame
) -> float:
    label_prob = vector_to_array("probability")[col("label").cast("int")]
    return (
        network.transform(rows)
        .agg(-avg(log(greatest(label_prob, lit(_MIN_PROBABILITY)))))
        .first()[0]
    )


def fit_network(
    training: DataFrame,
    layers: Sequence[int],
    held_back: Column,
    max_steps: int,
    steps_per_check: int = 25,
    min_gain: float = 0.01,
) -> tuple[MultilayerPerceptronClassificationModel, list[tuple[int, float]]]:
    """Return the network with the lowest validation log loss, and the learning curve as ``(steps, loss)`` pairs.

    ``training`` must be cached and have ``features`` and a zero-based ``label``; ``held_back`` selects the validation
    rows. Training stops at the first evaluation where the loss improves by less than ``min_gain``, or after
    ``max_steps``. If either split is empty, validation is skipped and the network is trained on all rows until the
    optimiser converges or reaches ``max_steps``.
    """
    estimator = MultilayerPerceptronClassifier(layers=list(layers), seed=SEED)
    train_df = training.filter(~held_back)
    validation_df = training.filter(held_back)
    if train_df.isEmpty() or validation_df.isEmpty():
        with _network_trainer(estimator, training) as fit:
            return fit(max_steps), []
    best_network = None
    best_loss = float("inf")
    learning_curve = []
    with _network_trainer(estimator, train_df) as fit:
        for completed_steps in range(0, max_steps, steps_per_check):
            steps = min(steps_per_check, max_steps - completed_steps)
            network = fit(steps)
            loss = _log_loss(network, validation_df)
            learning_curve.append((completed_steps + steps, loss))
            improvement = best_loss - loss
            if improvement > 0:
                best_network, best_loss = network, loss
            if improvement < min_gain:
                break
            estimator.setInitialWeights(network.weights)
    return best_network, learning_curve


def refit_network(
    training: DataFrame,
    layers: Sequence[int],
    learning_curve: Sequence[tuple[int, float]],
) -> MultilayerPerceptronClassificationModel:
    """Retrain on all rows, including validation rows, for the best step count in a :func:`fit_network` learning curve.

    The optimiser restarts at the same evaluation points, so its step sizes match those of the original run.
    """
    estimator = MultilayerPerceptronClassifier(layers=list(layers), seed=SEED)
    best_steps, _ = min(learning_curve, key=lambda point: point[1])
    with _network_trainer(estimator, training) as fit:
        for start_step, end_step in pairwise(
            [0, *(steps for steps, _ in learning_curve if steps <= best_steps)]
        ):
            network = fit(end_step - start_step)
            estimator.setInitialWeights(network.weights)
    return network
