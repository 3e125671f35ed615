"""Exact k-nearest-neighbour search on the sphere that avoids all-pairs joins in dense areas.

Listings with the same segment and coordinates form a site, and only the first k + 1 of a site can
be neighbours of any listing. Each site derives an upper bound on its search radius from adjacent
listings on a Z-order curve, then searches a grid with cells of about that size. This keeps the
candidate set small in both dense and sparse areas. Each listing is indexed on the coarsest grid
and replicated to the finer grids that are searched nearby. The grids use 3D Cartesian
coordinates, so the poles and the antimeridian need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    cos,
    degrees,
    explode,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    pmod,
    radians,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from recordflow.functions.points import EARTH_RADIUS_M, distance_m, to_cartesian
from recordflow.operators.skew import HotKeys, salted_join, get_salt_columns
from recordflow.schemas import POINT_COLUMNS
from recordflow.sources.workspace import materialize

_AXES = ("x", "y", "z")
# Distances are rounded to millimetres for ranking, so pad the search radius to include ties.
_TIE_MARGIN_M = 0.002
_STEPS_PER_BLOCK = 1 << 20
_PATCHES_PER_BLOCK = 1 << 7
# A finer grid replicates every nearby listing, so use it only where about this many lie within one cell width.
_MIN_ROWS_PER_CELL = 32


def _grid_level(search_radius: Column) -> Column:
    """Return the finest grid level at which a search of this radius spans at most two cells per axis."""
    return ceil(log(4.0, search_radius))


def _cell_index(coordinate_m: Column, level: Column | str = "grid") -> Column:
    """Return the cell index along one axis. Cells at grid level n are ``2 * 4**n`` metres wide."""
    return floor(coordinate_m / (2 * F.pow(4.0, level)))


def _explode_search_cells(
    queries: DataFrame, level: Column | str = "grid"
) -> DataFrame:
    """Explode each query into one row per cell within its search radius, replacing coordinates with cell indices."""
    for axis in _AXES:
        cell_range = sequence(
            _cell_index(col(axis) - col("reach"), level),
            _cell_index(col(axis) + col("reach"), level),
        )
        queries = queries.withColumn(axis, explode(cell_range))
    return queries


def _block_id(size_m: float) -> Column:
    return F.hash(*(floor(col(axis) / size_m) for axis in _AXES))


def _z_order_in_block(size_m: float) -> Column:
    """Return the Z-order index within a block. Parsing binary digits as octal leaves room to interleave three axes."""
    steps = (
        pmod(floor(col(axis) / size_m * _STEPS_PER_BLOCK), lit(_STEPS_PER_BLOCK))
        for axis in _AXES
    )
    x, y, z = (conv(F.bin(step), 8, 10).cast("bigint") for step in steps)
    return 4 * x + 2 * y + z


def _with_search_radius(
    points: DataFrame, segment_cols: Sequence[str], k: int, radius_m: float
) -> DataFrame:
    """Add ``reach``, an upper bound on the distance to the row's nearest neighbours, and its ``grid`` level.

    Any ``k`` other rows give a valid bound, so a skewed block can be split arbitrarily. The grid level
    affects only performance, not the result.
    """
    block_size_m = 8.0 * max(radius_m, 1)
    blocked_df = points.withColumns(to_cartesian()).withColumns(
        {
            "block": _block_id(block_size_m),
            "patch": _block_id(block_size_m / _PATCHES_PER_BLOCK),
        }
    )
    partition_cols = ["block", *segment_cols]
    if HotKeys.find(blocked_df, partition_cols):
        # Salt by patch to keep nearby points together, so that extra splits do not loosen the bounds.
        partition_cols += get_salt_columns(
            blocked_df,
            partition_cols,
            "patch",
            *get_salt_columns(blocked_df, ["patch", *segment_cols], *POINT_COLUMNS),
        )
    z_order_window = Window.partitionBy(*partition_cols).orderBy(
        _z_order_in_block(block_size_m), *POINT_COLUMNS, "listing_id"
    )
    point = struct(*POINT_COLUMNS)
    distances = sort_array(transform("around", lambda other: distance_m(point, other)))
    density_radius_m = least(
        distance_m(point, col("behind")), distance_m(point, col("ahead"))
    )
    return (
        blocked_df.withColumns(
            {
                "around": collect_list(point).over(z_order_window.rowsBetween(-k, k)),
                "behind": lag(point, _MIN_ROWS_PER_CELL).over(z_order_window),
                "ahead": lead(point, _MIN_ROWS_PER_CELL).over(z_order_window),
            }
        )
        .withColumn("reach", least(get(distances, k), lit(radius_m)) + _TIE_MARGIN_M)
        .withColumn(
            "grid",
            _grid_level(greatest("reach", least(density_radius_m / 2, lit(radius_m)))),
        )
        .select(*points.columns, "reach", "grid")
    )


def _replicate_to_search_grids(
    points: DataFrame, queries: DataFrame, segment_cols: Sequence[str], radius_m: float
) -> DataFrame:
    """Replicate each point to the coarsest ``grid`` and every finer one where a query overlaps its coarsest cell."""
    coarsest_level = _grid_level(lit(radius_m + _TIE_MARGIN_M))
    finer_levels = (
        _explode_search_cells(
            queries.filter(col("grid") < coarsest_level), coarsest_level
        )
        .groupBy(xxhash64(*_AXES, *segment_cols).alias("quarter"))
        .agg(collect_set("grid").alias("finer"))
    )
    coarse_cell_key = xxhash64(
        *(_cell_index(col(axis), coarsest_level) for axis in _AXES), *segment_cols
    )
    points = salted_join(
        points.withColumn("quarter", coarse_cell_key),
        materialize(finer_levels),
        ["quarter"],
    )
    return points.withColumn(
        "grid", explode(array_append(coalesce("finer", array()), coarsest_level))
    )


def _in_bounding_box(other: Column) -> Column:
    """Check if ``other`` may be within ``reach``. Much cheaper than a distance, at the cost of a few false positives."""
    radius_deg = degrees(col("reach") / EARTH_RADIUS_M)
    delta_lat, delta_lng = (F.abs(other[axis] - col(axis)) for axis in ("lat", "lng"))
    min_lng_scale = cos(radians(least(F.abs("lat") + radius_deg, lit(90.0))))
    return (delta_lat <= radius_deg) & (
        least(delta_lng, 360 - delta_lng) * min_lng_scale <= radius_deg
    )


def find_nearest_listings(
    listings: DataFrame, segment_cols: Sequence[str], k: int, radius_m: float
) -> DataFrame:
    """Pair each listing with its ``k`` nearest neighbours in the same segment within ``radius_m``.

    ``listings`` must have one row per ``listing_id``, valid coordinates and no nulls in ``segment_cols``.
    The result adds ``neighbour_no`` (1-based), ``distance_m`` and ``neighbour``, a struct of the other
    listing's columns. Distances are ranked in whole millimetres, with ties broken by ``listing_id``.
    """
    site_cols = [*POINT_COLUMNS, *segment_cols]
    neighbour_aliases = {
        column: f"other_{column}"
        for column in listings.columns
        if column not in segment_cols
    }
    neighbour = struct(
        *(col(alias).alias(column) for column, alias in neighbour_aliases.items())
    )
    site_window = Window.partitionBy(*site_cols).orderBy("listing_id")
    points = listings.withColumn("place", row_number().over(site_window)).filter(
        col("place") <= k + 1
    )
    points = materialize(
        _with_search_radius(points, segment_cols, k, radius_m)
    ).withColumns(to_cartesian())

    queries = points.filter(col("place") == 1).select(
        *site_cols, *_AXES, "reach", "grid"
    )
    candidates = (
        _replicate_to_search_grids(points, queries, segment_cols, radius_m)
        .select(*segment_cols, *_AXES, *neighbour_aliases, "grid")
        .withColumnsRenamed(neighbour_aliases)
        .withColumns({axis: _cell_index(col(axis)) for axis in _AXES})
    )
    # Use a sort-merge join: both sides are far larger than the source file size Spark uses to decide on a broadcast.
    queries = _explode_search_cells(queries).hint("merge")
    join_keys = [*_AXES, "grid", *segment_cols]
    hot_keys = HotKeys.find(candidates, join_keys)
    candidate_pairs = (
        hot_keys.join(candidates, queries, "inner")
        if hot_keys
        else candidates.join(queries, join_keys)
    )

    # Spark reshuffles for every operation keyed by doubles, so key by their hashes. Hashing a single double is one-to-one.
    coordinate_keys = {f"{axis}_key": xxhash64(axis) for axis in POINT_COLUMNS}
    distance_mm = floor(col("distance_m") * 1000 + 0.5)
    other_id = col("other_listing_id")
    # Keep k + 1 neighbours per site, since each listing's self-match is removed below.
    site_neighbours = (
        candidate_pairs.filter(_in_bounding_box(neighbour))
        .withColumns(
            {
                **coordinate_keys,
                "distance_m": distance_m(struct(*POINT_COLUMNS), neighbour),
            }
        )
        .filter(col("distance_m") <= least("reach", lit(radius_m)))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*coordinate_keys, *segment_cols).orderBy(
                    distance_mm, other_id
                )
            ),
        )
        .filter(col("place") <= k + 1)
        .select(
            *coordinate_keys,
            *segment_cols,
            "place",
            "distance_m",
            *neighbour_aliases.values(),
        )
    )
    ranks_after_self = (distance_mm > 0) | (other_id > col("listing_id"))
    return (
        salted_join(
            listings.withColumns(coordinate_keys),
            site_neighbours,
            [*coordinate_keys, *segment_cols],
            "inner",
        )
        .withColumn("neighbour_no", col("place") - ranks_after_self.cast("int"))
        .filter((other_id != col("listing_id")) & (col("neighbour_no") <= k))
        .select(
            *listings.columns,
            "neighbour_no",
            "distance_m",
            neighbour.alias("neighbour"),
        )
    )
