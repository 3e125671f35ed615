"""Data integrity checks. Parquet does not enforce key constraints, so these reports validate them instead."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
)

from recordflow.functions.points import has_point
from recordflow.operators import areas
from recordflow.operators.ordered import preceding_max
from recordflow.operators.spatial import LocalityMap
from recordflow.operators.versions import version_order
from recordflow.schemas import AREA_CODES, DIMENSIONS, POINT_COLUMNS, STORED_TABLES
from recordflow.sources.tables import open_store, read_table

# Primary keys of the stored tables and expected unique keys of the feeds.
AUDITED_KEYS = {name: table.key for name, table in STORED_TABLES.items()} | {
    "listing_records": ("run_id", "listing_id"),
    "search_pages": ("run_id", "page_no"),
    "asset_fetches": ("listing_id", "asset_url"),
}
# Each entry is (child table, parent table, foreign key columns).
FOREIGN_KEYS = [
    ("district_dim", "region_dim", STORED_TABLES["region_dim"].key),
    ("locality_dim", "district_dim", STORED_TABLES["district_dim"].key),
    *(
        ("listing_version", dimension, STORED_TABLES[dimension].key)
        for dimension in DIMENSIONS
    ),
    ("listing_asset", "listing_version", ("listing_id",)),
]


def key_violations(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Return keys that contain a null or are duplicated, as string arrays, with their ``occurrences``."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("occurrences"))
        .selectExpr(
            f"array({', '.join(f'string({column})' for column in key_cols)}) AS key",
            f"{' OR '.join(f'{column} IS NULL' for column in key_cols)} AS has_null",
            "occurrences",
        )
        .filter("has_null OR occurrences > 1")
    )


def key_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that each table's key is non-null and unique, and write the offending keys to ``key_violations``."""
    violation_dfs = []
    row_count_dfs = [
        spark.range(1).select(
            explode(lit(list(AUDITED_KEYS))).alias("table_name"), expr("0 AS row_count")
        )
    ]
    for name, key_cols in AUDITED_KEYS.items():
        df = read_table(spark, data_dir, name)
        violation_dfs.append(
            key_violations(df, key_cols).withColumn("table_name", lit(name))
        )
        row_count_dfs.append(df.selectExpr(f"'{name}' AS table_name", "1 AS row_count"))
    violations = open_store(spark, data_dir, out_dir).publish(
        "key_violations", reduce(DataFrame.unionByName, violation_dfs)
    )
    return (
        violations.unionByName(
            reduce(DataFrame.unionByName, row_count_dfs), allowMissingColumns=True
        )
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("sum(IF(has_null, occurrences, 0)) AS null_key_rows"),
            expr("count_if(NOT has_null) AS repeated_keys"),
            expr("sum(IF(NOT has_null, occurrences - 1, 0)) AS surplus_rows"),
        )
        .withColumn("passed", expr("null_key_rows = 0 AND repeated_keys = 0"))
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values in the stored tables that are missing from their parent table.

    All checks share one aggregation over the union of child and parent keys. A key with only child rows is orphaned.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ["listing_version", "listing_asset", *DIMENSIONS]
    }
    key_parts = ["part_1", "part_2", "part_3"]
    key_dfs = [
        tables[table]
        .filter(areas.codes_not_null(key_cols))
        .selectExpr(
            f"'{child}' AS child_table",
            f"'{parent}' AS parent_table",
            *(
                f"string({column}) AS {part}"
                for column, part in zip(
                    [*key_cols, "NULL", "NULL"], key_parts, strict=False
                )
            ),
            f"{table == child} AS is_child",
        )
        for child, parent, key_cols in FOREIGN_KEYS
        for table in (child, parent)
    ]
    return (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("child_table", "parent_table", *key_parts)
        .agg(count("*").alias("child_rows"), bool_and("is_child").alias("orphaned"))
        .filter("orphaned")
        .select(
            "child_table",
            "parent_table",
            concat_ws("|", *key_parts).alias("missing_key"),
            "child_rows",
        )
    )


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with version number gaps, null or out-of-order timestamps, or inconsistent area codes."""
    history = read_table(spark, data_dir, "listing_version")
    stats_by_area = (
        version_order(history)
        .scan(history, latest_stamp=preceding_max(col("created_at")))
        .groupBy("listing_id", *AREA_CODES)
        .agg(
            count("*").alias("versions"),
            F.max("version_no").alias("highest"),
            expr("count_if(version_no >= 1) AS numbered"),
            expr("count_if(created_at IS NULL) AS null_stamps"),
            expr("count_if(created_at < latest_stamp) AS backward_stamps"),
        )
    )
    return (
        stats_by_area.groupBy("listing_id")
        .agg(
            F.sum("versions").alias("versions"),
            expr("greatest(max(highest), 0) - sum(numbered) AS missing_numbers"),
            F.sum("null_stamps").alias("null_stamps"),
            F.sum("backward_stamps").alias("backward_stamps"),
            count("region_code").alias("area_variants"),
        )
        .filter(
            "missing_numbers > 0 OR null_stamps > 0 OR backward_stamps > 0 OR area_variants > 1"
        )
    )


def area_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return area names reported by the geocoder that differ from the stored name.

    Dimensions never overwrite the first name. A ``cosmetic`` conflict differs only in case or surrounding spaces.
    """
    responses = areas.decode_responses(read_table(spark, data_dir, "geocode_responses"))
    reported_names = (
        areas.build_area_candidates(
            responses.withColumn("boundary", lit(None)), "response_id"
        )
        .filter("complete AND area_name IS NOT NULL")
        .groupBy(*areas.AREA_KEY, col("area_name").alias("reported_name"))
        .agg(
            count_distinct("response_id").alias("responses"),
            F.max("response_id").alias("last_response_id"),
        )
    )
    stored_areas = areas.with_area_key(
        areas.read_stored_areas(partial(read_table, spark, data_dir))
    )
    return (
        areas.with_area_key(reported_names)
        .join(stored_areas.selectExpr("area", "area_name AS stored_name"), "area")
        .filter("reported_name IS DISTINCT FROM stored_name")
        .selectExpr(
            *areas.AREA_KEY,
            "reported_name",
            "stored_name",
            "responses",
            "last_response_id",
            "lower(trim(reported_name)) <=> lower(trim(stored_name)) AS cosmetic",
        )
    )


def area_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions whose point is not in their assigned locality, e.g. when a listing moved before a backfill.

    The ``verdict`` is 'unknown_locality', 'no_boundary' or 'outside'.
    """
    version_cols = ["listing_id", "version_no", *AREA_CODES]
    geocoded = read_table(spark, data_dir, "listing_version").filter(
        has_point() & areas.codes_not_null(AREA_CODES)
    )
    verdict = (
        when(col("has_boundary").isNull(), "unknown_locality")
        .when(~col("has_boundary"), "no_boundary")
        .otherwise("outside")
    )
    checked = LocalityMap.of(read_table(spark, data_dir, "locality_dim")).check(
        geocoded.select(*version_cols, *POINT_COLUMNS)
    )
    return checked.filter(~col("inside")).select(
        *version_cols, verdict.alias("verdict")
    )
