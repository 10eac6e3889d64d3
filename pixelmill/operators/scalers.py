"""Per-feature scalers that are fitted on training data and can be saved and applied to any dataset."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.functions.arrays import bind, constant_array, raise_error_with_value
from pixelmill.operators.statistics import compute_position_statistics
from pixelmill.sources.storage import read_json, write_json


@dataclass(frozen=True)
class Scaler:
    """Fitted statistics for each feature position. All lists are empty if the training data was empty."""

    min_value: list[float]
    max_value: list[float]
    mean: list[float]
    std_dev: list[float | None]

    @classmethod
    def fit(cls, examples: DataFrame) -> "Scaler":
        """Fit a scaler on the ``features`` column."""
        statistics = compute_position_statistics(examples).toArrow().sort_by("pos")
        return cls(**statistics.drop_columns(["pos", "examples"]).to_pydict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by :meth:`save`."""
        return cls(**read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as a new JSON file."""
        write_json(spark, path, asdict(self))

    @property
    def is_fitted(self) -> bool:
        """Whether the scaler was fitted on at least one row."""
        return bool(self.mean)

    def to_unit_range(self, values: Column) -> Column:
        """Min-max scale each feature to 0-1 without clipping. Constant features map to 0.5."""
        ranges = [high - low for low, high in zip(self.min_value, self.max_value)]
        return _center_and_scale(values, self.min_value, ranges, 0.5)

    def standardize(self, values: Column) -> Column:
        """Subtract each feature's mean and divide by its standard deviation. Constant features map to 0."""
        feature_stats = zip(self.min_value, self.max_value, self.std_dev)
        std_devs = [
            0.0 if low == high else std_dev for low, high, std_dev in feature_stats
        ]
        return _center_and_scale(values, self.mean, std_devs, 0.0)


def _center_and_scale(
    values: Column, offsets: list[float], scales: list[float], fallback: float
) -> Column:
    offset_array = constant_array(offsets)
    scale_array = constant_array(scales)

    def scale_element(value: Column, index: Column) -> Column:
        return F.when(scale_array[index] == 0, fallback).otherwise(
            (value - offset_array[index]) / scale_array[index]
        )

    def validate_and_scale(vector: Column) -> Column:
        size_error = raise_error_with_value(
            f"the scaler was fitted on {len(scales)} features, but a vector has",
            F.size(vector),
        )
        return F.when(F.size(vector) != len(scales), size_error).otherwise(
            F.transform(vector, scale_element)
        )

    return bind(values, validate_and_scale)
