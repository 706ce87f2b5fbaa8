"""Impute missing barometric altitudes from geometric altitude."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.functions.numbers import clamp
from glidepath.storage.scratch import checkpoint

_PLAUSIBLE_ALTITUDE_RANGE_M = (-1_000.0, 40_000.0)
_ALTITUDE_BIN_M = 250
_MEDIAN_ACCURACY = 1000


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return float(
        values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
    )


@dataclass(frozen=True)
class AltitudeModel:
    """Linear model of the difference between barometric and geometric altitude.

    The intercept (`offset_m`) captures the effect of weather, and the slope (`share`) that of air temperature.
    """

    offset_m: float
    share: float

    @classmethod
    def fit(cls, reports_df: DataFrame) -> "AltitudeModel | None":
        """Fit a Theil-Sen regression to the medians of each altitude bin, or return None for empty input.

        The fit takes a single pass over the data and is robust to outliers.
        """
        geometric, barometric = (
            clamp(F.col(name), *_PLAUSIBLE_ALTITUDE_RANGE_M)
            for name in ("geo_altitude", "baro_altitude")
        )
        median_exprs = (
            F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY)
            for value in (geometric, barometric - geometric)
        )
        bins_df = reports_df.groupBy(F.floor(geometric / _ALTITUDE_BIN_M)).agg(
            *median_exprs, F.count("*")
        )
        if not (medians := bins_df.collect()):
            return None

        _, altitudes, differences, weights = np.array(medians, float).T
        i, j = np.triu_indices(len(altitudes), 1)
        slopes = (differences[j] - differences[i]) / (altitudes[j] - altitudes[i])
        slope = (
            _weighted_median(slopes, weights[i] * weights[j]) if len(slopes) else 0.0
        )
        return cls(_weighted_median(differences - slope * altitudes, weights), slope)

    def predict(self, geo_altitude: Column) -> Column:
        """Predict barometric altitude from geometric altitude."""
        return (
            clamp(geo_altitude, *_PLAUSIBLE_ALTITUDE_RANGE_M) * (1 + self.share)
            + self.offset_m
        )


def impute_altitude(staged_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the barometric altitude of every airborne report that has a geometric altitude.

    `row_role` is 'fill' for rows that need imputation, 'train' for training rows ingested before the cutoff,
    and 'test' for the remaining rows, which are held out for evaluation.
    """
    is_before_cutoff = F.col("ingested_at") < utc.timestamp_literal(cutoff)
    role = (
        F.when(F.isnull("baro_altitude"), "fill")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    airborne_df = staged_df.where(~F.col("on_ground") & F.isnotnull("geo_altitude"))
    reports_df = checkpoint(
        airborne_df.select(
            "source_offset", role.alias("row_role"), "geo_altitude", "baro_altitude"
        )
    )
    model = AltitudeModel.fit(reports_df.where("row_role = 'train'"))
    prediction = (
        model.predict(F.col("geo_altitude")) if model else F.lit(None).cast("double")
    )
    return reports_df.withColumn("predicted_altitude", prediction)
