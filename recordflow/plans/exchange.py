"""Export and import listing history (CSV with WKT) and boundaries (GeoJSON) for spatial databases and GIS tools.

Each import replaces its table atomically. Invalid rows are written to a reject table with a reject reason.
"""

from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    flatten,
    forall,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from recordflow.functions import boundaries
from recordflow.functions.geocoder import STRICT_JSON, parse_boundary
from recordflow.functions.points import is_finite, parse_point, point_text
from recordflow.operators.areas import codes_not_null
from recordflow.operators.columns import with_columns_evaluated_once
from recordflow.operators.rejects import accepted, rejected
from recordflow.operators.skew import salted_join
from recordflow.schemas import AREA_CODES, POINT_COLUMNS, STORED_TABLES
from recordflow.sources.store import Changes, Store
from recordflow.sources.tables import read_table
from recordflow.sources.workspace import (
    materialize,
    output_folder,
    materialize_if_needed,
)

_HISTORY_TABLE = STORED_TABLES["listing_version"]
_CSV_COLUMNS = [
    "location" if name == "lng" else name
    for name in _HISTORY_TABLE.columns
    if name != "lat"
]
# Match PostgreSQL's COPY format: quotes are doubled, null is an empty field, and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_GEOJSON_PROPERTIES = [*AREA_CODES, "locality_name", "postal_code"]


def _import_table(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a table with the rows that have no ``reject_reason`` and a unique key, and return the result."""
    key = list(STORED_TABLES[table].key)
    df = materialize(df)
    duplicate_keys = (
        accepted(df).groupBy(key).agg(count("*").alias("holders")).filter("holders > 1")
    )
    reason = coalesce("reject_reason", when(col("holders").isNotNull(), "repeated_key"))
    validated = (
        salted_join(df, materialize_if_needed(duplicate_keys), key)
        .withColumn("reject_reason", reason)
        .drop("holders")
    )
    rejects = rejected(validated, "import", "file", *key, "source")
    changes = Changes(
        replace={
            table: accepted(validated).drop("file", "source"),
            f"{table}_import_rejects": rejects,
        }
    )
    store.commit(f"import/{table}", changes)
    return store.parts(table)[-1].read(store.spark)


def _with_validation_result(
    df: DataFrame, values: dict[str, Column], reason: Column, raw_record: Column
) -> DataFrame:
    """Select ``values`` along with the file name, the ``reject_reason`` and, for rejected rows, the raw record."""
    reject_columns = {
        "reject_reason": col("reject_reason"),
        "source": when(isnotnull("reject_reason"), raw_record),
    }
    columns = (value.alias(name) for name, value in (values | reject_columns).items())
    return with_columns_evaluated_once(df, {"reject_reason": reason}).select(
        "file", *columns
    )


def export_history(spark: SparkSession, data_dir: str, csv_dir: str) -> None:
    """Write the history to a new directory as CSV, replacing the coordinates with a WKT point in ``location``.

    Points with a missing or non-finite coordinate are written as null.
    """
    lng, lat = map(col, POINT_COLUMNS)
    location = when(
        is_finite(lng) & is_finite(lat),
        point_text(lng.cast("string"), lat.cast("string")),
    )
    history = read_table(spark, data_dir, "listing_version").withColumn(
        "location", location
    )
    history.select(*(col(name).cast("string") for name in _CSV_COLUMNS)).write.options(
        **_CSV_OPTIONS
    ).csv(csv_dir)


def import_history(spark: SparkSession, csv_dir: str, store_dir: str) -> DataFrame:
    """Overwrite a store's history from exported CSV files, and return it with the original ``location`` strings.

    Rows with the wrong number of fields, an invalid value or point, or a null or duplicate key go to
    ``listing_version_import_rejects``. A header mismatch in any file fails the import.
    """
    # The CSV parser substitutes nullValue for empty fields, so it must be a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid4().hex, multiLine=True, enforceSchema=False
    )
    string_schema = ", ".join(f"{name} string" for name in [*_CSV_COLUMNS, "torn"])
    raw_rows = reader.csv(csv_dir, string_schema, columnNameOfCorruptRecord="torn")
    raw_rows = raw_rows.withColumn("file", col("_metadata.file_name"))
    raw_rows = with_columns_evaluated_once(
        raw_rows, {"point": parse_point(col("location"))}
    )
    typed_columns = {
        name: col(name).try_cast(dtype)
        for name, dtype in _HISTORY_TABLE.columns.items()
        if name not in POINT_COLUMNS
    }
    reason = (
        when(isnotnull("torn"), "bad_row")
        .when(
            reduce(
                or_,
                (
                    isnotnull(name) & value.isNull()
                    for name, value in typed_columns.items()
                ),
            ),
            "bad_value",
        )
        .when(isnotnull("location") & isnull("point"), "bad_point")
        .when(reduce(or_, map(isnull, _HISTORY_TABLE.key)), "null_key")
    )
    values = (
        typed_columns
        | {axis: col("point")[axis] for axis in POINT_COLUMNS}
        | {"location": col("location")}
    )
    validated = _with_validation_result(
        raw_rows, values, reason, coalesce("torn", to_json(struct(*_CSV_COLUMNS)))
    )
    insert_index = _CSV_COLUMNS.index("location") + 1
    imported = _import_table(Store(spark, store_dir), "listing_version", validated)
    return imported.select(
        *_CSV_COLUMNS[:insert_index], *POINT_COLUMNS, *_CSV_COLUMNS[insert_index:]
    )


def history_wkt_exchange(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the history as CSV and import it into a new store to show what a round trip preserves."""
    out_dir = output_folder(spark, out_dir)
    export_history(spark, data_dir, f"{out_dir}/csv")
    return import_history(spark, f"{out_dir}/csv", f"{out_dir}/store")


def _to_geojson_geometry(boundary: Column) -> Column:
    all_finite = forall(flatten(boundaries.boundary_positions(boundary)), is_finite)
    return when(
        all_finite,
        struct(lit("MultiPolygon").alias("type"), boundary.alias("coordinates")),
    )


def export_boundaries(spark: SparkSession, data_dir: str, geojson_dir: str) -> None:
    """Write the localities to a new directory as newline-delimited GeoJSON Features.

    JSON cannot represent non-finite numbers, so a boundary that contains one is written as null.
    """
    features = read_table(spark, data_dir, "locality_dim").select(
        lit("Feature").alias("type"),
        struct(*_GEOJSON_PROPERTIES).alias("properties"),
        _to_geojson_geometry(col("boundary")).alias("geometry"),
    )
    features.write.json(geojson_dir, ignoreNullFields=False)


def import_boundaries(
    spark: SparkSession, geojson_dir: str, store_dir: str
) -> DataFrame:
    """Overwrite a store's localities from newline-delimited GeoJSON files, and return the imported rows.

    Features that are malformed, have a null code or duplicate key, or have a non-null geometry that is
    not a well-formed MultiPolygon go to ``locality_dim_import_rejects``.
    """
    properties_ddl = ", ".join(f"{name}: string" for name in _GEOJSON_PROPERTIES)
    feature = from_json(
        "value",
        f"type string, properties struct<{properties_ddl}>, geometry string",
        STRICT_JSON,
    )
    lines = (
        spark.read.text(geojson_dir)
        .withColumn("file", col("_metadata.file_name"))
        .filter(trim("value") != "")
    )
    lines = with_columns_evaluated_once(
        lines, {"feature": feature, "boundary": parse_boundary(col("value"))}
    )
    reason = (
        when(
            json_object_keys("value").isNull()
            | ~col("feature.type").eqNullSafe("Feature"),
            "bad_feature",
        )
        .when(
            ~codes_not_null([f"feature.properties.{code}" for code in AREA_CODES]),
            "null_code",
        )
        .when(isnotnull("feature.geometry") & isnull("boundary"), "no_multipolygon")
    )
    values = {name: col("feature.properties")[name] for name in _GEOJSON_PROPERTIES} | {
        "boundary": col("boundary")
    }
    return _import_table(
        Store(spark, store_dir),
        "locality_dim",
        _with_validation_result(lines, values, reason, col("value")),
    )


def boundary_geojson_exchange(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the localities as GeoJSON and import them into a new store to show what a round trip preserves.

    Returns each imported locality with its ``geometry`` as a GeoJSON string, plus its size and bounding box.
    """
    out_dir = output_folder(spark, out_dir)
    boundary = col("boundary")
    export_boundaries(spark, data_dir, f"{out_dir}/geojson")
    return import_boundaries(spark, f"{out_dir}/geojson", f"{out_dir}/store").select(
        *_GEOJSON_PROPERTIES,
        to_json(_to_geojson_geometry(boundary)).alias("geometry"),
        *(
            stat.alias(name)
            for name, stat in (
                boundaries.counts(boundary) | boundaries.bounding_box(boundary)
            ).items()
        ),
    )
