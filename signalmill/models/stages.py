"""Adapters for using the library's fitted transformations as persistable Spark ML ``Pipeline`` stages."""

from collections.abc import Callable
from typing import get_args

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from signalmill.models.trees import TreeEncoder
from signalmill.operators.cleaning import AutoCleaner, Imputer
from signalmill.operators.matrix import MatrixEncoder
from signalmill.operators.woe import WoeEncoder

type Transformation = AutoCleaner | Imputer | MatrixEncoder | TreeEncoder | WoeEncoder

_TRANSFORMATION_TYPES = {
    cls.__name__: cls for cls in get_args(Transformation.__value__)
}


class FunctionEstimator(Estimator):
    """An estimator that wraps a fit function, such as ``FunctionEstimator(lambda df: Imputer.fit(df, median=["age"]))``.

    Inside a ``CrossValidator`` it is refitted on every training fold, so no statistics leak from the validation fold.
    """

    def __init__(self, fit: Callable[[DataFrame], Transformation]):
        super().__init__()
        self._fit_transformation = fit

    def _fit(self, dataset: DataFrame) -> "FittedStage":
        return FittedStage(self._fit_transformation(dataset))


class FittedStage(Model, MLWritable, MLReadable):
    """A pipeline stage that wraps a fitted transformation."""

    def __init__(self, transformation: Transformation):
        super().__init__()
        self.transformation = transformation

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.transformation.transform(dataset)

    def write(self) -> MLWriter:
        """Return the writer used by ``save``."""
        return _FittedStageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by ``load``."""
        return _FittedStageReader()


class _FittedStageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {"kind": type(self._stage.transformation).__name__}
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, extraMetadata=metadata
        )
        self._stage.transformation.save(f"{path}/data")


class _FittedStageReader(MLReader):
    def load(self, path: str) -> FittedStage:
        transformation_cls = _TRANSFORMATION_TYPES[
            DefaultParamsReader.loadMetadata(path, self.sparkSession)["kind"]
        ]
        return FittedStage(transformation_cls.load(f"{path}/data"))
