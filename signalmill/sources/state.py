"""Human-readable JSON persistence for fitted statistics that are guaranteed to be small."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from signalmill.sources.storage import read_small_file, write_small_file


def write_state(directory: str, state: dict) -> None:
    """Write a dictionary to ``state.json`` in the given directory."""
    write_small_file(
        SparkSession.active(),
        f"{directory}/state.json",
        json.dumps(state, ensure_ascii=False, indent=1),
    )


def read_state(directory: str) -> dict:
    """Read a dictionary from ``state.json`` in the given directory."""
    return json.loads(read_small_file(SparkSession.active(), f"{directory}/state.json"))


class JsonStateMixin:
    """Adds ``save`` and ``load`` to a dataclass whose fields are plain JSON values."""

    def save(self, path: str) -> None:
        """Save the fields as JSON in a new directory."""
        write_state(path, asdict(self))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load an instance written by :meth:`save`."""
        return cls(**read_state(path))
