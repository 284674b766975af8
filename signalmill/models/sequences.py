"""Next-item prediction that combines directed item factors, repeats of recent items and popularity.

The model is a mixture transition distribution (Raftery, 1985). The next item is a popular item, a repeat of the item
at some lag, or a transition from that item. The mixture weight of each component at each lag is also learned.

Histories are ``(user, item, age)`` rows, where ``age`` is the number of later actions by the same user.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from signalmill.functions.columns import literal_array, alias_columns
from signalmill.functions.hashing import uniform
from signalmill.functions.numeric import dot, int_div, fill_null
from signalmill.models.factorization import Factors
from signalmill.operators.linalg import (
    SparseMatrix,
    gram_matrix,
    principal_axes,
    project,
    random_signs,
    to_vectors,
)
from signalmill.operators.ordered import top_k
from signalmill.operators.skew import KeyProfile, skew_join
from signalmill.runtime import run_concurrently, map_concurrently
from signalmill.sources.state import read_state, write_state
from signalmill.sources.storage import materialize, scratch_tables

log = logging.getLogger(__name__)

# Histories of any length are split into chunks of this many actions, which overlap by the window size.
PIECE_ACTIONS = 1000
_SVD_OVERSAMPLING = 16
_MAX_EM_ITERATIONS = 200


def with_recent_items(histories_df: DataFrame, window: int) -> DataFrame:
    """Return ``(user, item, age, recent)``: each action with its ``window`` preceding items, most recent first."""
    min_successor_age = greatest(col("age") - window, lit(0))
    chunk_ids = sequence(
        int_div(min_successor_age, PIECE_ACTIONS), int_div("age", PIECE_ACTIONS)
    )
    by_chunk = histories_df.withColumn("piece", explode(chunk_ids)).groupBy(
        "user", "piece"
    )
    chunks_df = by_chunk.agg(
        sort_array(collect_list(struct("age", "item")))["item"].alias("items")
    )
    exploded_df = chunks_df.select(
        "*", posexplode(F.slice("items", 1, PIECE_ACTIONS)).alias("at", "item")
    )
    age = col("piece") * PIECE_ACTIONS + col("at")
    recent = F.slice("items", col("at") + 2, window)
    return exploded_df.select("user", "item", *alias_columns(age=age, recent=recent))


def _randomized_svd(
    matrix: SparseMatrix, items_df: DataFrame, size: int, passes: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(id, vector)`` row and column factors whose dot products best approximate a square matrix.

    Randomized subspace iteration alternates between multiplying by the matrix and by its transpose, and
    orthonormalizes the basis after each step using its small Gram matrix.
    """
    width = size + _SVD_OVERSAMPLING
    item_count = items_df.count()

    @arrow_udf("array<float>")
    def init_vectors(ids: pa.Array) -> pa.Array:
        return to_vectors(random_signs(ids.to_numpy(), width))

    def project_vectors(
        vectors_df: DataFrame, axes: np.ndarray, num_dims: int
    ) -> DataFrame:
        projection = np.pad(axes, [(0, 0), (0, width - axes.shape[1])])[:, :num_dims]
        return vectors_df.select("id", project("vector", projection).alias("vector"))

    next_basis_df = items_df.select("id", init_vectors("id").alias("vector"))
    for operand in [matrix, matrix.transposed(item_count)] * passes:
        basis_df = next_basis_df
        product_df = materialize(operand.times(next_basis_df, item_count, width))
        singular_values, axes = principal_axes(
            gram_matrix(product_df, "vector", width), width, tolerance=1e-10
        )
        next_basis_df = project_vectors(product_df, axes / singular_values, width)
    return project_vectors(basis_df, axes, size), project_vectors(
        product_df, axes, size
    )


def factorize_transitions(
    actions: DataFrame,
    size: int,
    decay: float = 0.5,
    damping: float = 20.0,
    passes: int = 2,
) -> Factors:
    """Learn a source and a target vector per item from the materialized output of :func:`with_recent_items`.

    The dot product of a source (``users``) and a target (``items``) estimates the probability that the target is the
    next different item. It is not necessarily symmetric. Each earlier and later item within the window form a pair,
    whose weight is multiplied by ``decay`` for each action in between. The weighted counts are normalized by the square
    roots of both items' totals and reduced to ``size`` dimensions. ``damping`` is added to the totals so that random
    co-occurrences of rare items do not dominate a dimension. One extra dimension holds the target's popularity, which
    is the fallback for sources with few pairs.
    """
    spark = actions.sparkSession
    pairs_df = actions.select(
        *alias_columns(col="item"), posexplode("recent").alias("gap", "row")
    ).filter("row != col")
    with scratch_tables(spark) as store:
        counts_df = store(
            pairs_df.groupBy("row", "col").agg(
                F.sum(F.pow(lit(decay), "gap")).alias("weight")
            )
        )
        endpoints_df = counts_df.selectExpr(
            "stack(2, row, weight, 0D, col, 0D, weight) as (id, row_mass, col_mass)",
            "0 as uses",
        )
        endpoints_df = endpoints_df.union(actions.selectExpr("item", "0D", "0D", "1"))
        marginals = {
            f"{side}_mass": F.sum(f"{side}_mass") + damping for side in ("row", "col")
        }
        items_df = store(
            endpoints_df.groupBy("id").agg(
                *alias_columns(
                    **marginals, popularity=F.sum("uses") / max(actions.count(), 1)
                )
            )
        )

        key_profile = KeyProfile(counts_df, ["row", "col"])
        for side in ("row", "col"):
            counts_df = skew_join(
                counts_df,
                items_df.select(col("id").alias(side), f"{side}_mass"),
                [side],
                "inner",
                key_profile,
            )
        matrix = SparseMatrix.of(
            counts_df.withColumn("weight", F.expr("weight / sqrt(row_mass * col_mass)"))
        )
        row_factors_df, col_factors_df = _randomized_svd(matrix, items_df, size, passes)

        def finalize_factors(spec: tuple) -> DataFrame:
            factors_df, scale, popularity_term = spec
            scaled = coalesce(
                transform("vector", lambda value: value * scale),
                array_repeat(lit(0.0), size),
            )
            vector = array_append(scaled, popularity_term).alias("vector")
            return materialize(
                items_df.join(factors_df, "id", "left").select("id", vector)
            )

        source_spec = row_factors_df, 1 / sqrt("row_mass"), damping / col("row_mass")
        target_spec = col_factors_df, sqrt("col_mass"), col("popularity")
        return Factors(
            *map_concurrently(spark, finalize_factors, [source_spec, target_spec]),
            size + 1,
            [],
        )


def _compute_component_likelihoods(
    actions: DataFrame, transitions: Factors, window: int
) -> DataFrame:
    """Return the likelihood of each action under each mixture component, skipping actions with no preceding items.

    The ``chances`` array holds the popularity, then a repeat at each lag, then a transition at each lag.
    """
    popularity_df = transitions.items.select(
        *alias_columns(item="id", popularity=element_at("vector", -1))
    )
    known_df = skew_join(
        actions.withColumnRenamed("user", "owner"), popularity_df, ["item"], "inner"
    )
    pairs_df = known_df.select(
        "owner", "age", "item", "popularity", posexplode("recent").alias("gap", "user")
    )
    scored_df = transitions.predict(pairs_df, "follows")
    component_exprs = [
        "double(user = item)",
        "greatest(coalesce(follows, popularity), 0)",
    ]
    per_lag_sql = ", ".join(
        f"max(if(gap = {lag}, {expr}, 0))"
        for expr in component_exprs
        for lag in range(window)
    )
    return (
        scored_df.groupBy("owner", "age")
        .agg(F.expr(f"array(max(popularity), {per_lag_sql}) as chances"))
        .select("chances")
    )


def fit_mixture(rows: DataFrame, start: np.ndarray, tolerance: float) -> np.ndarray:
    """Estimate maximum-likelihood mixture weights from materialized rows of component likelihoods (``chances``).

    Expectation-maximization (EM) stops when an iteration improves the mean log-likelihood by less than ``tolerance``.
    If no row has a positive likelihood, the weights stay at ``start``, normalized to sum to 1.
    """
    weights = start / start.sum()
    prev_log_likelihood = -np.inf
    update_expr = F.expr(
        f"array({', '.join(f'avg(chances[{i}] / chance)' for i in range(len(start)))})"
    )
    for _ in range(_MAX_EM_ITERATIONS):
        mixture_df = rows.withColumn(
            "chance", dot("chances", literal_array(weights, "double"))
        ).filter("chance > 0")
        log_likelihood, multipliers = mixture_df.agg(
            avg(F.log("chance")), update_expr
        ).first()
        if log_likelihood is None or log_likelihood - prev_log_likelihood < tolerance:
            break
        weights = weights * multipliers
        prev_log_likelihood = log_likelihood
    else:
        log.warning(
            "the mixture was still improving after %d passes", _MAX_EM_ITERATIONS
        )
    return weights


@dataclass(frozen=True)
class NextItemModel:
    """Directed item factors with mixture weights for ``popular`` items and per-lag ``repeats`` and ``followers``."""

    transitions: Factors
    popular: float
    repeats: list[float]
    followers: list[float]

    @classmethod
    def fit(
        cls,
        histories_df: DataFrame,
        size: int = 64,
        window: int = 10,
        decay: float = 0.5,
        held_back: float = 0.2,
        tolerance: float = 2e-3,
    ) -> "NextItemModel":
        """Fit on all actions in materialized histories; see :func:`factorize_transitions` and :func:`fit_mixture`.

        Factors overfit their training pairs, so the mixture weights are fitted on a ``held_back`` fraction of users,
        with factors trained on the remaining users. The final factors are trained on all users.
        """
        if min(size, window) < 1:
            raise ValueError("size and window must be at least 1")
        spark = histories_df.sparkSession
        actions_df = materialize(with_recent_items(histories_df, window))
        is_holdout = uniform("mixture", "user") < held_back

        def fit_weights() -> list[float]:
            train_factors = factorize_transitions(
                actions_df.filter(~is_holdout), size, decay
            )
            initial_lag_weights = 1 / np.arange(1, window + 1) ** 2
            likelihoods_df = materialize(
                _compute_component_likelihoods(
                    actions_df.filter(is_holdout), train_factors, window
                )
            )
            return fit_mixture(
                likelihoods_df,
                np.array([1, *initial_lag_weights, *initial_lag_weights]),
                tolerance,
            ).tolist()

        transitions, weights = run_concurrently(
            spark, lambda: factorize_transitions(actions_df, size, decay), fit_weights
        )
        return cls(
            transitions, weights[0], weights[1 : window + 1], weights[window + 1 :]
        )

    def recommend(self, histories_df: DataFrame, count: int) -> DataFrame:
        """Return ``(user, rank, item, score)`` with the exact top ``count`` known items for each materialized history.

        Each history is reduced to one vector, which is searched against all targets without enumerating the pairs.
        The user's recent items also receive their repeat probability. Unknown items fall back to popularity and are
        never recommended themselves. Scores are estimated probabilities, and ties are broken by the lower item id.
        """
        sources_df = self.transitions.users
        targets_df = self.transitions.items
        width = self.transitions.width
        repeat_weight, transition_weight = (
            get(lit(weights), col("age").cast("int"))
            for weights in (self.repeats, self.followers)
        )
        recent_df = histories_df.filter(col("age") < len(self.repeats))
        fallback_vector = [0.0] * (width - 1) + [1.0]
        source_vector = coalesce("vector", literal_array(fallback_vector, "double"))
        weighted_vector = transform(source_vector, lambda value: value * col("share"))
        sorted_vectors = sort_array(
            collect_list(struct("age", weighted_vector.alias("part")))
        )["part"]
        popularity_vector = literal_array(
            self.popular * np.array(fallback_vector), "double"
        )
        user_vector = aggregate(
            sorted_vectors,
            popularity_vector,
            lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
        )
        joined_df = skew_join(
            recent_df.withColumn("share", transition_weight),
            sources_df.withColumnRenamed("id", "item"),
            ["item"],
        )
        users_df = materialize(
            joined_df.groupBy(*alias_columns(id="user")).agg(
                user_vector.alias("vector")
            )
        )

        model = Factors(users_df, targets_df, width, [])
        repeats_df = recent_df.groupBy("user", "item").agg(
            F.sum(repeat_weight.cast("decimal(19, 18)")).cast("double").alias("again")
        )
        candidates_df = repeats_df.unionByName(
            model.recommend(repeats_df, count).select("user", "item"),
            allowMissingColumns=True,
        )
        scored_df = model.predict(materialize(candidates_df), "score").dropna(
            subset=["score"]
        )
        final_df = scored_df.withColumn("score", col("score") + fill_null("again", 0.0))
        return top_k(final_df, ["user"], [desc("score"), "item"], count).select(
            "user", "rank", "item", "score"
        )

    def save(self, path: str) -> None:
        """Save both factor tables and the mixture weights."""
        write_state(
            path,
            {
                "popular": self.popular,
                "repeats": self.repeats,
                "followers": self.followers,
            },
        )
        self.transitions.save(f"{path}/transitions")

    @classmethod
    def load(cls, path: str) -> "NextItemModel":
        """Load a model written by :meth:`save`."""
        return cls(Factors.load(f"{path}/transitions"), **read_state(path))
