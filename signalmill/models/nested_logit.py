"""Logistic regression on indicators of nested ids, such as advertiser, campaign, ad and creative, by Newton's method.

Each id's indicator is the sum of its children's, so first-order solvers need hundreds of passes. The same nesting
makes exact second-order steps cheap. Rows are sorted by id and partitioned into blocks. A level that occurs in a single
block with a single ancestor path is *private*: it is fitted within that block by eliminating one field at a time, in
linear time. This leaves only the *shared* levels: those that violate the nesting or span blocks, and their ancestors.
Spark sums the per-block equations for these, so each pass over the data yields one exact Newton step.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import int_div
from signalmill.models.wide import (
    INTERCEPT,
    WEIGHTS,
    WideLearner,
    WideModel,
    indicators,
    level_name,
)
from signalmill.operators.linalg import MAX_TILE_TASKS, to_vectors
from signalmill.operators.ordered import number_rows
from signalmill.operators.reshape import explode_tokens
from signalmill.operators.skew import filter_groups
from signalmill.runtime import cached, parallelism, create_local_dataframe
from signalmill.sources.storage import materialize

BLOCK_ROWS = 200_000
# Lower bound on the block size, which is reduced when full-size blocks would leave cores idle.
MIN_BLOCK_SIZE = 500
# The system for the shared levels is solved on the driver, so its number of matrix entries is capped.
MAX_SHARED_CELLS = 5_000_000
_MAX_NEWTON_STEPS = 100
_MAX_PASSES = 1000
_ROUNDING_TOLERANCE = 1e-12


class _TooManySharedLevelsError(Exception):
    """Raised when the system for the shared levels is too large to collect to the driver."""


def _minimize_newton(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, list[float]]:
    """Run Newton's method, halving any step that increases the loss. ``evaluate`` returns ``(loss, step)``."""
    loss, step = evaluate(weights)
    losses = [loss]
    while np.abs(step).max(initial=0) > tolerance:
        if len(losses) == _MAX_NEWTON_STEPS:
            raise RuntimeError(
                f"the logit has not converged after {_MAX_NEWTON_STEPS} steps; allow a larger tolerance"
            )
        # Far from the optimum the curvature nearly vanishes, and a full step would overshoot by orders of magnitude.
        step = step / max(1, np.abs(step).max() / 4)
        new_loss, next_step = evaluate(weights + step)
        if new_loss <= loss * (1 + _ROUNDING_TOLERANCE):
            weights = weights + step
            loss = new_loss
            step = next_step
        else:
            step = step / 2
        losses.append(loss)
    return weights + step, losses


def _lookup_indices(
    names: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> np.ndarray:
    """Return each name's index in ``vocabulary``; null and unknown names map to ``len(vocabulary)``."""
    return (
        pc.index_in(names, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.int64)
    )


@dataclass(frozen=True)
class _Block:
    """The rows of one block. ``shared`` and ``private`` hold, per field and row, an index into their level names."""

    trials: np.ndarray
    positives: np.ndarray
    shared: np.ndarray
    private: np.ndarray
    private_names: pa.Array
    penalty: float

    @classmethod
    def of(cls, rows: pa.Table, shared_names: pa.Array, penalty: float) -> "_Block":
        names = rows["path"].combine_chunks().flatten()
        shared_idx = _lookup_indices(names, shared_names)
        private_names = (
            names.filter(shared_idx == len(shared_names)).drop_null().unique()
        )
        levels = [
            idx.reshape(len(rows), -1).T
            for idx in (shared_idx, _lookup_indices(names, private_names))
        ]
        return cls(
            rows["trials"].to_numpy(),
            rows["positives"].to_numpy(),
            *levels,
            private_names,
            penalty,
        )

    def fit(
        self, shared_weights: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal private weights and each row's log-odds offset, given fixed shared weights."""
        offsets = np.append(shared_weights, 0)[self.shared].sum(axis=0)
        initial_weights = np.zeros(len(self.private_names))
        return (
            _minimize_newton(
                lambda weights: self.eliminate(weights, offsets)[:2],
                initial_weights,
                tolerance,
            )[0],
            offsets,
        )

    def eliminate(
        self, weights: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Return the loss, the Newton step for the private weights, and per-row gradients and Hessians after that step.

        All rows of a private level have the same ancestors, so an ancestor update shifts their margins equally. The
        level cancels a known fraction of that shift and propagates the remaining gradient and Hessian to its parent.
        """
        weights = np.append(weights, 0)
        margins = offsets + weights[self.private].sum(axis=0)
        negative_loss = np.logaddexp(0, margins)
        positive_loss = np.logaddexp(0, -margins)
        loss = (
            self.trials - self.positives
        ) @ negative_loss + self.positives @ positive_loss
        gradients = self.trials * np.exp(-positive_loss) - self.positives
        hessians = self.trials * np.exp(-positive_loss - negative_loss)
        back_substitutions = []
        for levels in self.private[::-1]:
            hessian_diag = np.bincount(levels, hessians, len(weights)) + self.penalty
            local_step = (
                -(np.bincount(levels, gradients, len(weights)) + self.penalty * weights)
                / hessian_diag
            )
            shrinkage = self.penalty / hessian_diag
            local_step[-1], shrinkage[-1] = 0, 1
            gradients = gradients + hessians * local_step[levels]
            hessians = hessians * shrinkage[levels]
            back_substitutions.append((local_step[levels], 1 - shrinkage[levels]))
        step, margin_shifts = np.zeros(len(weights)), 0
        for levels, (local_step, coupling) in zip(
            self.private, reversed(back_substitutions)
        ):
            step[levels] = updates = local_step - coupling * margin_shifts
            margin_shifts = margin_shifts + updates
        return (
            loss + self.penalty * weights @ weights / 2,
            step[:-1],
            gradients,
            hessians,
        )

    def shared_equations(
        self, shared_weights: np.ndarray, tolerance: float
    ) -> pa.Table:
        """Return the sparse entries of the shared weights' Hessian, augmented with their gradient and the loss."""
        loss, _, gradients, hessians = self.eliminate(
            *self.fit(shared_weights, tolerance)
        )
        num_shared = len(shared_weights)
        cells = [[num_shared * (num_shared + 1) + num_shared]]
        values = [[loss]]
        for rows in self.shared:
            cells.append(rows[rows < num_shared] * (num_shared + 1) + num_shared)
            values.append(gradients[rows < num_shared])
        for rows, columns in product(self.shared, repeat=2):
            both_shared = (rows < num_shared) & (columns < num_shared)
            cells.append(rows[both_shared] * (num_shared + 1) + columns[both_shared])
            values.append(hessians[both_shared])
        unique_cells, inverse = np.unique(np.concatenate(cells), return_inverse=True)
        return pa.table(
            {
                "cell": unique_cells,
                "value": np.bincount(inverse, np.concatenate(values)),
            }
        )


def _solve_conjugate_gradient(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve a sparse positive definite system by conjugate gradients with a diagonal (Jacobi) preconditioner."""
    diagonal = np.bincount(rows, values * (rows == columns))
    solution = np.zeros(len(target))
    residual = target.copy()
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(20 * len(target)):
        if sq_norm <= _ROUNDING_TOLERANCE**2 * initial_sq_norm:
            break
        matvec = np.bincount(rows, values * direction[columns])
        step_size = sq_norm / (direction @ matvec)
        solution += step_size * direction
        residual -= step_size * matvec
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _collect_sorted(df: DataFrame) -> pa.Table:
    table = df.limit(MAX_SHARED_CELLS + 1).toArrow()
    if len(table) > MAX_SHARED_CELLS:
        raise _TooManySharedLevelsError
    return table.sort_by(table.column_names[0])


def _get_shared_level_names(rows: DataFrame) -> pa.Array:
    """Return the intercept, followed by all levels with multiple blocks or ancestor paths, and their ancestors."""
    levels_df = explode_tokens(rows, ["block", "path"], "path", "name").withColumn(
        "line", F.slice("path", 1, col("at") + 1)
    )
    is_shared = F.min(xxhash64("block", "line")) != F.max(xxhash64("block", "line"))
    shared_df = filter_groups(
        levels_df,
        ["name"],
        col("crossing") | (col("name") == INTERCEPT),
        crossing=is_shared,
    )
    return (
        _collect_sorted(shared_df.select(explode("line")).dropna().distinct())
        .column(0)
        .combine_chunks()
    )


def fit_nested_logit(
    groups: DataFrame,
    fields: Sequence[str],
    penalty: float = 1.0,
    tolerance: float = 1e-5,
) -> WideModel:
    """Fit a logistic regression that minimises total log loss plus ``penalty`` times half the squared weights.

    The intercept is not penalized. ``groups`` is a materialized DataFrame with a row ``count`` per combination of
    ``fields`` and binary ``label``. The model scores :func:`signalmill.models.wide.indicators` of the fields, so null
    levels have no weight. List the fields from coarsest to finest. A different order or imperfect nesting gives the
    same optimum, but with more shared levels. The final step changes no weight by more than ``tolerance``, and leaves
    an error of about its square.

    If the fields are so heavily crossed that the shared system exceeds MAX_SHARED_CELLS, there is little nesting to
    exploit. The same objective is then minimised with sharded weights by :class:`signalmill.models.wide.WideLearner`.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    try:
        return _fit_by_elimination(groups, fields, penalty, tolerance)
    except _TooManySharedLevelsError:
        learner = WideLearner(
            logistic=True,
            penalty=penalty,
            tolerance=(tolerance / 100) ** 2,
            max_passes=_MAX_PASSES,
        )
        return learner.fit(
            groups.withColumn("features", indicators(fields)), fields, col("count")
        )


def _fit_by_elimination(
    groups: DataFrame, fields: Sequence[str], penalty: float, tolerance: float
) -> WideModel:
    spark = groups.sparkSession
    count = col("count").cast("double")
    outcome_aggs = alias_columns(
        trials=F.sum(count), positives=F.sum(count * col("label"))
    )
    num_groups, trials, positives = groups.agg(F.count("*"), *outcome_aggs).first()
    if not trials or positives in (0, trials):
        return WideModel.constant(spark, positives / trials if trials else 0.5)
    block_size = min(
        max(math.ceil(num_groups / parallelism(spark)), MIN_BLOCK_SIZE), BLOCK_ROWS
    )
    path = array(lit(INTERCEPT), *[level_name(field, col(field)) for field in fields])
    numbered_df = number_rows(
        groups.groupBy(*fields).agg(*outcome_aggs), [], fields, "place"
    )
    blocked_df = numbered_df.select(
        "trials",
        "positives",
        *alias_columns(path=path, block=int_div("place", block_size).cast("int")),
    )

    with cached(
        blocked_df.repartitionById(
            min(math.ceil(num_groups / block_size), MAX_TILE_TASKS), "block"
        )
    ) as cached_df:
        shared_names = _get_shared_level_names(cached_df)
        penalties = penalty * (np.arange(len(shared_names)) > 0)

        def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
            def build_equations(block_rows: pa.Table) -> pa.Table:
                return _Block.of(block_rows, shared_names, penalty).shared_equations(
                    weights, tolerance
                )

            partials_df = cached_df.groupBy("block").applyInArrow(
                build_equations, "cell long, value double"
            )
            cells, values = (
                column.to_numpy()
                for column in _collect_sorted(
                    partials_df.groupBy("cell").sum("value")
                ).columns
            )
            row, column = np.divmod(cells, len(shared_names) + 1)
            in_hessian = column < len(shared_names)
            *gradient, loss = values[~in_hessian]
            hessian = (
                values[in_hessian]
                + penalties[row[in_hessian]] * (row == column)[in_hessian]
            )
            step = _solve_conjugate_gradient(
                row[in_hessian],
                column[in_hessian],
                hessian,
                -(gradient + penalties * weights),
            )
            return float(loss + penalties @ weights**2 / 2), step

        initial_weights = (penalties == 0) * math.log(positives / (trials - positives))
        shared_weights, losses = _minimize_newton(evaluate, initial_weights, tolerance)

        def fit_private_weights(block_rows: pa.Table) -> pa.Table:
            block = _Block.of(block_rows, shared_names, penalty)
            weights, _ = block.fit(shared_weights, tolerance)
            return pa.table(
                {"name": block.private_names, "weights": to_vectors(weights[:, None])}
            )

        shared_df = create_local_dataframe(
            spark,
            zip(shared_names.to_pylist()[1:], shared_weights[1:, None].tolist()),
            WEIGHTS,
        )
        weights_df = materialize(
            cached_df.groupBy("block")
            .applyInArrow(fit_private_weights, WEIGHTS)
            .union(shared_df)
        )
    return WideModel(
        weights_df, float(shared_weights[0]), logistic=True, factors=0, losses=losses
    )
