"""Exact geospatial k-nearest-neighbor search using equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.operators.joins import salted_join
from rentlake.operators.keys import top_n_per_key
from rentlake.operators.lineage import materialize
from rentlake.operators.stacking import union_by_name

EARTH_RADIUS_M = 6_371_000
COORDINATE_COLUMNS = ["latitude", "longitude"]

_CELL_COLUMNS = ["cell_x", "cell_y", "cell_z"]
# The search radius grows by this factor on each iteration.
_RADIUS_GROWTH_FACTOR = 5


def find_nearest_points(
    queries: DataFrame,
    points: DataFrame,
    join_keys: Sequence[str],
    point_id: str,
    k: int,
    max_metres: int,
) -> DataFrame:
    """Return up to ``k`` neighbors per distinct query: the ``point``, its distance in whole ``metres`` and ``rank``.

    A query consists of COORDINATE_COLUMNS and the ``join_keys`` its points must match. Ties go to the lowest ``point_id``.

    The search starts with a radius of a few metres and expands only for queries with fewer than ``k`` neighbors, so
    the cost per query is roughly independent of point density. Only the first ``k`` points at identical coordinates
    can be nearest neighbors, so the rest are pruned and many points at one address add no cost.
    """
    query_key = [*join_keys, *COORDINATE_COLUMNS]
    pruned_points = top_n_per_key(points, query_key, [F.asc(point_id)], k, "rank")
    targets = materialize(
        pruned_points.select(*join_keys, F.struct(*points.columns).alias("point"))
    )
    pending = materialize(queries.select(*query_key).distinct())
    results = []
    for radius in _search_radii(max_metres):
        pairs = _join_within_radius(pending, targets, join_keys, radius)
        ranked = materialize(
            top_n_per_key(
                pairs,
                query_key,
                [F.asc("metres"), F.asc(f"point.{point_id}")],
                k,
                "rank",
            )
        )
        if radius == max_metres:
            return union_by_name([*results, ranked])
        completed = ranked.filter(F.col("rank") == k).select(*query_key)
        results.append(ranked.join(completed, query_key, "left_semi"))
        pending = materialize(pending.join(completed, query_key, "left_anti"))


def _search_radii(max_metres: int) -> list[int]:
    return (
        [max_metres]
        if max_metres < 2 * _RADIUS_GROWTH_FACTOR
        else [*_search_radii(max_metres // _RADIUS_GROWTH_FACTOR), max_metres]
    )


def _join_within_radius(
    queries: DataFrame, targets: DataFrame, join_keys: Sequence[str], radius: int
) -> DataFrame:
    """Join on 3D grid cells to avoid edge cases at the poles and antimeridian. A query probes at most eight cells."""
    half_width = radius + 1
    for name, query_coord, target_coord in zip(
        _CELL_COLUMNS,
        _to_cartesian(*COORDINATE_COLUMNS),
        _to_cartesian("point.latitude", "point.longitude"),
    ):
        cells = F.sequence(
            *(
                F.floor((query_coord + sign * half_width) / (2 * half_width))
                for sign in (-1, 1)
            )
        )
        queries = queries.withColumn(name, F.explode(cells))
        targets = targets.withColumn(name, F.floor(target_coord / (2 * half_width)))
    pairs = salted_join(
        targets, queries, [*join_keys, *_CELL_COLUMNS], "inner", ["point"]
    ).drop(*_CELL_COLUMNS)
    return pairs.withColumn("metres", _haversine_metres()).filter(
        F.col("metres") <= radius
    )


def _to_cartesian(latitude: str, longitude: str) -> list[Column]:
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return [
        EARTH_RADIUS_M * coord
        for coord in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    ]


def _haversine_metres() -> Column:
    """Compute the great-circle distance between a query location and its ``point`` with the haversine formula."""
    sin_half_dlat, sin_half_dlon = (
        F.sin(F.radians(F.col(f"point.{name}") - F.col(name)) / 2)
        for name in COORDINATE_COLUMNS
    )
    half_chord = F.sqrt(
        sin_half_dlat**2
        + F.cos(F.radians("latitude"))
        * F.cos(F.radians("point.latitude"))
        * sin_half_dlon**2
    )
    return F.floor(
        2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0))) + 0.5
    ).cast("int")
