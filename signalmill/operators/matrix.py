"""Encode a mixed-type table as one sparse feature matrix, with no per-column configuration."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from signalmill.functions.columns import alias_columns
from signalmill.operators.cleaning import Imputer
from signalmill.operators.encoding import Dictionary
from signalmill.operators.profiling import is_numerical, profile_columns
from signalmill.sources.state import read_state, write_state


@dataclass(frozen=True)
class MatrixEncoder:
    """Encodes each numerical column as one median-imputed slot and one-hot encodes categoricals by training level."""

    roles: dict[str, str]
    imputer: Imputer
    dictionary: Dictionary

    @classmethod
    def fit(
        cls, train: DataFrame, max_missing: float = 0.6, categorical: Sequence[str] = ()
    ) -> "MatrixEncoder":
        """Infer each column's role, skipping those too often missing; ``categorical`` overrides the inference."""
        roles, medians = {}, {}
        for profile in profile_columns(train):
            if (profile.missing_share or 0) > max_missing:
                continue
            if profile.name not in categorical and is_numerical(
                train.schema[profile.name], profile.distinct_values
            ):
                roles[profile.name] = "numerical"
                medians[profile.name] = profile.median
            else:
                roles[profile.name] = "categorical"
        return cls(
            roles,
            Imputer(medians),
            Dictionary.fit(train, [name for name in roles if name not in medians]),
        )

    @property
    def offsets(self) -> dict[str, int]:
        """The number of slots that precede each feature."""
        return dict(
            zip(
                self.roles,
                accumulate(
                    (self.dictionary.sizes.get(name, 1) for name in self.roles),
                    initial=0,
                ),
            )
        )

    @property
    def width(self) -> int:
        """The total number of slots."""
        return self.dictionary.width + len(self.imputer.fills)

    def transform(self, df: DataFrame, output_column: str = "entries") -> DataFrame:
        """Add a column with each row's non-zero ``(slot, feature, value)`` entries, ordered by one-based slot."""

        def build_entry(feature: str, offset: int):
            slot, value = (
                (lit(1), feature)
                if feature in self.imputer.fills
                else (
                    col(f"{feature}_code"),
                    lit(1.0),
                )
            )
            return struct(
                *alias_columns(
                    slot=(slot + offset).cast("long"), feature=lit(feature), value=value
                )
            )

        entries = array(
            *[build_entry(feature, offset) for feature, offset in self.offsets.items()]
        )
        entries = entries.cast(
            "array<struct<slot: bigint, feature: string, value: double>>"
        )
        nonzero_entries = F.filter(
            entries, lambda entry: entry["slot"].isNotNull() & (entry["value"] != 0)
        )
        return self.dictionary.encode(self.imputer.transform(df)).select(
            *df.columns, nonzero_entries.alias(output_column)
        )

    def save(self, path: str) -> None:
        """Save the roles, offsets, fill values and category levels to ``path``."""
        write_state(
            path,
            {"roles": self.roles, "offsets": self.offsets, "fills": self.imputer.fills},
        )
        self.dictionary.save(f"{path}/dictionary")

    @classmethod
    def load(cls, path: str) -> "MatrixEncoder":
        """Load an encoder written by :meth:`save`."""
        state = read_state(path)
        return cls(
            state["roles"],
            Imputer(state["fills"]),
            Dictionary.load(f"{path}/dictionary"),
        )
