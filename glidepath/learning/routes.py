"""Discover arrival and departure routes by clustering observed tracks.

A track's shape is its bearing from the airport in each of several concentric rings. This is robust to holding
patterns and coverage gaps, which would distort a shape sampled along the path.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.analytics.holds import HOLD_INPUT_COLUMNS, aggregate_holds_by_track
from glidepath.analytics.tracks import TRACK_KEY, classify_track, build_track_points
from glidepath.functions import utc
from glidepath.functions.geo import EARTH_RADIUS_KM
from glidepath.functions.numbers import dot_product, percent, rounded_mean
from glidepath.models.staging import bearing_from_airport
from glidepath.operators.rows import create_literal_df
from glidepath.operators.sequences import first_non_null, last_non_null
from glidepath.session import run_concurrently
from glidepath.settings import DEFAULTS, Settings

ROUTE_KINDS = ("arrival", "departure")
RINGS_KM = tuple(pairwise((12, 25, 45, 75, 120)))
OFF_ROUTE = "off_route"

# Maximum bearing difference, averaged over the rings, for a track to match a route.
ROUTE_WIDTH_DEGREES = 25

# A route needs at least this many tracks and this share of the tracks of its kind. K-means fits more clusters
# than an airport has routes, and clusters within one route width of each other are then merged.
MIN_TRACKS, MIN_SHARE = 3, 0.02
MAX_ROUTES = 16


@dataclass(frozen=True)
class Route:
    """A route whose `shape` holds the east and north components of one unit vector per ring, innermost first."""

    kind: str
    shape: tuple[float, ...]

    @property
    def bearings(self) -> list[int]:
        """The bearing from the airport in each ring, in degrees clockwise from north."""
        east, north = np.reshape(self.shape, (-1, 2)).T
        return [round(bearing) % 360 for bearing in np.degrees(np.arctan2(east, north))]

    @property
    def name(self) -> str:
        """The bearings joined in flight order, such as '036-037-039-030'."""
        return "-".join(f"{bearing:03d}" for bearing in self._as_flown(self.bearings))

    def path(self, settings: Settings = DEFAULTS) -> str:
        """Return a WKT linestring through the middle of each ring, for plotting on a map."""
        radii_deg = np.degrees(np.mean(RINGS_KM, axis=1) / EARTH_RADIUS_KM)
        offsets = np.vstack(
            [(0, 0), np.reshape(self.shape, (-1, 2)) * radii_deg[:, None]]
        )
        offsets[:, 0] /= math.cos(math.radians(settings.airport_latitude))
        coordinates = offsets + (settings.airport_longitude, settings.airport_latitude)
        vertices = ", ".join(
            f"{lon:.3f} {lat:.3f}" for lon, lat in self._as_flown(list(coordinates))
        )
        return f"LINESTRING ({vertices})"

    def _as_flown(self, inner_to_outer: list) -> list:
        return inner_to_outer[::-1] if self.kind == "arrival" else inner_to_outer


def compute_track_shapes(
    staged_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every arrival and departure with its `shape`, duration in `minutes` and `hold_minutes`.

    A ring with no reports is filled with the bearing of the nearest ring that has one. The shape is null if the
    track has no reports in any ring.
    """
    points_df = build_track_points(staged_df, HOLD_INPUT_COLUMNS, settings)
    bearing = F.col("bearing")

    def mean_bearing(inner_km: float, outer_km: float) -> Column:
        in_ring = (F.col("distance_km") >= inner_km) & (F.col("distance_km") < outer_km)
        return F.atan2(
            F.sum(F.when(in_ring, F.sin(bearing))),
            F.sum(F.when(in_ring, F.cos(bearing))),
        )

    ring_indices = range(len(RINGS_KM))
    fallback_orders = (
        sorted(ring_indices, key=lambda other: (abs(other - ring), -other))
        for ring in ring_indices
    )
    filled = [
        F.coalesce(*(F.col("bearings")[other] for other in order))
        for order in fallback_orders
    ]
    shape = F.when(
        filled[0].isNotNull(),
        F.array(*(trig_fn(angle) for angle in filled for trig_fn in (F.sin, F.cos))),
    )
    return (
        points_df.withColumn("bearing", bearing_from_airport(settings))
        .groupBy(*TRACK_KEY)
        .agg(
            classify_track(
                first_non_null("on_ground", "point_index"),
                last_non_null("on_ground", "point_index"),
            ).alias("kind"),
            utc.periods_between("track_start", F.max("polled_at_ts"), utc.MINUTE).alias(
                "minutes"
            ),
            F.array(*(mean_bearing(*ring) for ring in RINGS_KM)).alias("bearings"),
        )
        .where(F.col("kind").isin(*ROUTE_KINDS))
        .join(aggregate_holds_by_track(points_df, settings), list(TRACK_KEY), "left")
        .select(*TRACK_KEY, "kind", "minutes", "hold_minutes", shape.alias("shape"))
    )


def _unit_vectors(shape: np.ndarray) -> np.ndarray:
    ring_vectors = shape.reshape(-1, 2)
    return (
        ring_vectors
        / np.maximum(np.linalg.norm(ring_vectors, axis=1, keepdims=True), 1e-12)
    ).ravel()


def _fit_routes_for_kind(
    shapes_df: DataFrame, kind: str, max_routes: int, min_share: float
) -> list[Route]:
    tracks_df = shapes_df.where((F.col("kind") == kind) & F.isnotnull("shape"))
    if tracks_df.isEmpty():
        return []
    features_df = tracks_df.select(array_to_vector("shape").alias("features"))
    # The block solver fails when there are fewer distinct shapes than clusters.
    model = KMeans(k=max_routes, maxIter=10, tol=0.01, seed=1, solver="row").fit(
        features_df
    )
    clusters = sorted(
        zip(model.summary.clusterSizes, model.clusterCenters()),
        key=lambda cluster: -cluster[0],
    )

    min_similarity = len(RINGS_KM) * math.cos(math.radians(ROUTE_WIDTH_DEGREES))
    sizes, sums = [], []
    for size, centroid in clusters:
        similarities = [
            _unit_vectors(total) @ _unit_vectors(centroid) for total in sums
        ]
        if max(similarities, default=0) >= min_similarity:
            nearest_index = int(np.argmax(similarities))
            sizes[nearest_index] += size
            sums[nearest_index] += size * centroid
        else:
            sizes.append(size)
            sums.append(size * centroid)
    min_size = max(MIN_TRACKS, min_share * sum(sizes))
    return [
        Route(kind, tuple(_unit_vectors(total).tolist()))
        for size, total in zip(sizes, sums)
        if size >= min_size
    ]


def fit_routes(
    shapes_df: DataFrame, max_routes: int = MAX_ROUTES, min_share: float = MIN_SHARE
) -> list[Route]:
    """Cluster the output of `compute_track_shapes`, inferring the number of routes. The input is scanned many times.

    Each kind gets at most `max_routes` routes, each with at least `min_share` of that kind's tracks. No tracks are
    dropped: `assign_routes` maps the remaining ones to a route within tolerance, or to `OFF_ROUTE`.
    """
    fit_tasks = (
        partial(_fit_routes_for_kind, shapes_df, kind, max_routes, min_share)
        for kind in ROUTE_KINDS
    )
    routes_per_kind = run_concurrently(shapes_df.sparkSession, *fit_tasks)
    return [route for routes in routes_per_kind for route in routes]


def assign_routes(shapes_df: DataFrame, routes: list[Route]) -> DataFrame:
    """Add each track's nearest `route` of the same kind and its `deviation_deg`. Unmatched tracks get `OFF_ROUTE`."""

    def build_candidate(route: Route) -> Column:
        similarity = dot_product(F.col("shape"), route.shape) / len(RINGS_KM)
        deviation = F.degrees(F.acos(F.least(similarity, F.lit(1.0))))
        is_match = (F.col("kind") == route.kind) & (
            similarity >= math.cos(math.radians(ROUTE_WIDTH_DEGREES))
        )
        return F.when(
            is_match,
            F.struct(
                deviation.alias("deviation_deg"), F.lit(route.name).alias("route")
            ),
        )

    fallback = F.struct(
        F.lit(None).cast("double").alias("deviation_deg"),
        F.lit(OFF_ROUTE).alias("route"),
    )
    nearest = (
        F.coalesce(F.array_min(F.array(*map(build_candidate, routes))), fallback)
        if routes
        else fallback
    )
    return shapes_df.withColumn("nearest", nearest).select(
        *shapes_df.columns, "nearest.route", "nearest.deviation_deg"
    )


def summarise_routes(
    shapes_df: DataFrame, routes: list[Route], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each route's path, traffic and holding statistics. Every arrival and departure is counted exactly once."""
    paths_df = create_literal_df(
        shapes_df.sparkSession,
        (
            (route.kind, route.name, route.bearings[-1], route.path(settings))
            for route in routes
        ),
        "kind string, route string, outer_bearing_deg bigint, path string",
    )
    track_count = F.col("track_count")
    return (
        assign_routes(shapes_df, routes)
        .groupBy("kind", "route")
        .agg(
            F.count("*").alias("track_count"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            rounded_mean("minutes", 1).alias("avg_track_minutes"),
            F.count("hold_minutes").alias("held_tracks"),
            percent(F.count("hold_minutes"), F.count("*"), 1).alias("pct_held"),
            rounded_mean("hold_minutes", 1).alias("avg_hold_minutes"),
            rounded_mean("deviation_deg", 1).alias("avg_deviation_deg"),
        )
        .withColumn(
            "pct_of_kind",
            percent(
                track_count, F.sum(track_count).over(Window.partitionBy("kind")), 1
            ),
        )
        .join(paths_df, ["kind", "route"], "left")
    )
