"""Point-in-polygon lookups implemented as equi-joins.

Localities range from a few streets to whole plains, so no single grid resolution suits them all.
Each boundary is indexed by the few cells it overlaps in a grid whose cells are about its own size,
and each point probes its cell in every grid in use. Boundary edges are indexed by latitude band,
so a candidate point is only tested against the few edges at its own latitude.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    size,
    struct,
    when,
)

from recordflow.functions import boundaries
from recordflow.functions.points import is_finite
from recordflow.operators.columns import with_columns_evaluated_once
from recordflow.operators.skew import join_dimension
from recordflow.schemas import AREA_CODES, POINT_COLUMNS
from recordflow.sources.workspace import materialize_all, spread

_EDGES_PER_BAND = 16
_MAX_BANDS = 64
_MIN_EXTENT = 1e-4
# Tolerance so that the bounding box filter keeps points that rounding puts on the other side of an edge.
_BOX_MARGIN = 1e-9


def _cell_index(coord_col: str) -> Column:
    """Return the grid cell index of a coordinate. Cells at grid level n are 4**n degrees wide."""
    return floor(col(coord_col) / F.pow(4.0, "grid"))


def _band_index(lat: Column) -> Column:
    return floor((lat - col("min_lat")) / col("band_height"))


def _with_bounding_box(localities: DataFrame) -> DataFrame:
    """Add each locality's bounding box, the grid level for its size and its latitude band height."""
    boundary = col("boundary")
    width = col("max_lng") - col("min_lng")
    height = col("max_lat") - col("min_lat")
    band_count = least(
        floor(size(boundaries.boundary_positions(boundary)) / _EDGES_PER_BAND) + 1,
        lit(_MAX_BANDS),
    )
    with_bbox = with_columns_evaluated_once(
        localities.select(*AREA_CODES, "postal_code", "boundary"),
        boundaries.bounding_box(boundary),
    )
    return with_bbox.withColumns(
        {
            "has_boundary": boundary.isNotNull(),
            "grid": floor(log(4.0, greatest(width, height, lit(_MIN_EXTENT)))),
            "band_height": when(
                (height > 0) & is_finite(width + height), height / band_count
            ),
        }
    )


@dataclass(frozen=True)
class LocalityMap:
    """Spatial index of locality boundaries for point-in-polygon joins.

    ``boxes`` has one row per locality, with its bounding box, grid level and band height;
    ``bands`` has the edges in each latitude band.
    """

    boxes: DataFrame
    bands: DataFrame

    @classmethod
    def of(cls, localities: DataFrame) -> "LocalityMap":
        def intersects_band(edge: Column) -> Column:
            lat_a, lat_b = edge["a"]["lat"], edge["b"]["lat"]
            return (lat_a != lat_b) & col("band").between(
                _band_index(least(lat_a, lat_b)), _band_index(greatest(lat_a, lat_b))
            )

        polygons = _with_bounding_box(spread(localities)).withColumn(
            "edges", boundaries.edges(col("boundary"))
        )
        bands = polygons.withColumn(
            "band", explode(sequence(lit(0), _band_index(col("max_lat"))))
        )
        return cls(
            _with_bounding_box(localities).drop("boundary"),
            bands.select(
                *AREA_CODES, "band", F.filter("edges", intersects_band).alias("edges")
            ),
        )

    def materialized(self) -> "LocalityMap":
        """Return a materialized copy of the index for reuse across batches."""
        return LocalityMap(*materialize_all(self.boxes, self.bands))

    def _test(self, candidates: DataFrame) -> DataFrame:
        """Add the point-in-polygon flag ``inside`` to rows that have a point and a locality's bounding box."""
        with_band = candidates.withColumn("band", _band_index(col("lat")))
        with_band = join_dimension(with_band, self.bands, [*AREA_CODES, "band"], "left")
        is_inside = _is_finite_point() & boundaries.contains_point(
            col("edges"), col("lng"), col("lat")
        )
        return with_band.withColumn("inside", coalesce(is_inside, lit(False)))

    def locate(self, df: DataFrame) -> DataFrame:
        """Return one row per distinct point in ``df`` that falls within a locality.

        ``matches`` counts the localities that contain the point. The area codes and ``postal_code``
        come from the match with the lowest area codes.
        """
        cells = (
            self.boxes.filter(col("band_height").isNotNull())
            .withColumn(
                "cell_x",
                explode(sequence(_cell_index("min_lng"), _cell_index("max_lng"))),
            )
            .withColumn(
                "cell_y",
                explode(sequence(_cell_index("min_lat"), _cell_index("max_lat"))),
            )
        )
        grid_levels = (
            self.boxes.filter(col("band_height").isNotNull())
            .agg(collect_set("grid"))
            .scalar()
        )
        probes = (
            df.select(*POINT_COLUMNS)
            .filter(_is_finite_point())
            .distinct()
            .withColumn("grids", grid_levels)
            .select(*POINT_COLUMNS, explode("grids").alias("grid"))
            .withColumns({"cell_x": _cell_index("lng"), "cell_y": _cell_index("lat")})
        )
        candidates = join_dimension(probes, cells, ["grid", "cell_x", "cell_y"]).filter(
            col("lng").between(
                col("min_lng") - _BOX_MARGIN, col("max_lng") + _BOX_MARGIN
            )
            & col("lat").between(col("min_lat"), col("max_lat"))
        )
        return (
            self._test(candidates)
            .filter("inside")
            .groupBy(*POINT_COLUMNS)
            .agg(
                count("*").cast("int").alias("matches"),
                F.min(struct(*AREA_CODES, "postal_code")).alias("first"),
            )
            .select(*POINT_COLUMNS, "matches", "first.*")
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Test each row's point against the locality identified by the row's area codes.

        Adds ``inside`` and ``has_boundary``; the latter is null if the locality does not exist.
        """
        with_bbox = join_dimension(df, self.boxes, AREA_CODES, "left")
        return self._test(with_bbox).select(*df.columns, "has_boundary", "inside")


def _is_finite_point() -> Column:
    return is_finite(col("lng")) & is_finite(col("lat"))
