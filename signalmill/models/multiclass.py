"""One-vs-rest gradient-boosted trees for multiclass classification."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from signalmill.functions.columns import bind_once, literal_array, alias_columns
from signalmill.functions.numeric import indicator, safe_divide
from signalmill.models.training import Predictor, training_set
from signalmill.models.trees import TreeEncoder, TreeModel
from signalmill.runtime import collect_bounded, map_concurrently
from signalmill.sources.state import read_state, write_state

# Each class has its own model, and all models are serialized with the scoring tasks.
MAX_CLASSES = 2000


def class_counts(df: DataFrame, label_col: str) -> dict[str, int]:
    """Return the row count of each non-null class, with classes sorted in code point order."""
    counts_df = df.dropna(subset=[label_col]).groupBy(label_col).count()
    return dict(sorted(collect_bounded(counts_df, MAX_CLASSES, "classes")))


@dataclass(frozen=True)
class MulticlassTrees:
    """One-vs-rest boosted models, trained on one row per example. Class scores are normalized to sum to 1."""

    encoder: TreeEncoder
    members: dict[str, Predictor]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        label_col: str,
        classes: Sequence[str],
        encoder: TreeEncoder,
        booster: GBTClassifier,
        weight: Column | float = 1.0,
    ) -> "MulticlassTrees":
        """Fit the per-class models concurrently on a single cached copy of a materialized DataFrame."""
        weighted_booster = booster.copy().setWeightCol("_weight")
        encoded_df = encoder.transform(df).select(
            *keys, "features", *alias_columns(_class=label_col, _weight=lit(weight))
        )
        with training_set(encoded_df, keys, count=df.count()) as train_df:

            def fit_one_vs_rest(name: str) -> Predictor:
                return Predictor.fit(
                    weighted_booster,
                    train_df.withColumn("label", indicator(col("_class") == name)),
                )

            return cls(
                encoder,
                dict(
                    zip(
                        classes,
                        map_concurrently(df.sparkSession, fit_one_vs_rest, classes),
                    )
                ),
            )

    def ranked(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        class_col: str,
        top_k: int | None = None,
    ) -> DataFrame:
        """Return ``(*keep_cols, rank, <class_col>, prob)`` for each row's ``top_k`` classes (all by default).

        Ties are broken by code point order. Classes are ranked within each row, so no shuffle is needed.
        """
        scored_df = self.encoder.transform(df)
        score_cols = [f"_score_{i}" for i in range(len(self.members))]
        for model, score_col in zip(self.members.values(), score_cols):
            scored_df = model.score(scored_df, score_col)

        def build_predictions(scores: Column) -> Column:
            def normalize(total: Column) -> Column:
                def to_prediction(score: Column, class_name: Column) -> Column:
                    return struct(
                        *alias_columns(
                            doubt=-safe_divide(
                                score, total, 1 / max(len(score_cols), 1)
                            ),
                            value=class_name,
                        )
                    )

                return zip_with(
                    scores, literal_array(self.members, "string"), to_prediction
                )

            return bind_once(
                aggregate(scores, lit(0.0), lambda acc, score: acc + score), normalize
            )

        top_predictions = F.slice(
            sort_array(
                bind_once(array(*score_cols).cast("array<double>"), build_predictions)
            ),
            1,
            top_k or len(score_cols),
        )
        exploded_df = scored_df.select(
            *keep_cols, posexplode(top_predictions).alias("_place", "_guess")
        )
        output_cols = {
            "rank": col("_place") + 1,
            class_col: "_guess.value",
            "prob": F.abs("_guess.doubt"),
        }
        return exploded_df.select(*keep_cols, *alias_columns(**output_cols))

    def importances(self) -> dict[str, float]:
        """Return each column's impurity-based feature importance, averaged over the classes."""
        per_class = [
            TreeModel(self.encoder, model).importances()
            for model in self.members.values()
        ]
        return {
            name: sum(scores[name] for scores in per_class) / max(len(per_class), 1)
            for name in self.encoder.names
        }

    def save(self, path: str) -> None:
        """Save the class list, the encoder and the per-class models."""
        write_state(path, {"classes": list(self.members)})
        self.encoder.save(f"{path}/encoder")
        indexed_models = enumerate(self.members.values())
        map_concurrently(
            SparkSession.active(),
            lambda item: item[1].save(f"{path}/trees/{item[0]}"),
            indexed_models,
        )

    @classmethod
    def load(cls, path: str) -> "MulticlassTrees":
        """Load a model written by :meth:`save`."""
        models = {
            name: Predictor.load(f"{path}/trees/{i}")
            for i, name in enumerate(read_state(path)["classes"])
        }
        return cls(TreeEncoder.load(f"{path}/encoder"), models)
