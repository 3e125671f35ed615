"""Parse geocoder responses and build the region, district and locality dimensions from them."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from recordflow.functions.geocoder import parse_geocoder_response, parse_boundary
from recordflow.functions.points import has_point
from recordflow.operators.columns import (
    with_columns_evaluated_once,
    parse_distinct_texts,
)
from recordflow.operators.ordered import first_per_key, last_per_key
from recordflow.operators.rejects import accepted, rejected
from recordflow.operators.skew import join_dimension, salted_join
from recordflow.schemas import AREA_CODES, DIMENSIONS, POINT_COLUMNS, STORED_TABLES

LEVELS = {"region": AREA_CODES[:1], "district": AREA_CODES[:2], "locality": AREA_CODES}
AREA_KEY = ["area_level", *AREA_CODES]


def with_answer(responses: DataFrame) -> DataFrame:
    """Add ``usable`` and the fields parsed from ``body``: area codes, names, ``postal_code`` and ``geometry_type``."""
    decoded = with_columns_evaluated_once(
        responses, {"_answer": parse_geocoder_response(col("body"))}
    )
    return decoded.select(
        *responses.columns, col("_answer").isNotNull().alias("usable"), "_answer.*"
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the columns from ``with_answer``. All points in a locality share the same body."""
    return parse_distinct_texts(responses, "body", with_answer)


def get_usable_responses(responses: DataFrame, localities: DataFrame) -> DataFrame:
    """Return the decoded usable responses with a ``new_locality`` flag and, for new localities only, the ``boundary``.

    Boundaries make up most of a response body. Omitting those already stored avoids shuffling them.
    """
    known_localities = localities.select(*AREA_CODES, lit(True).alias("_known"))

    def decode(bodies: DataFrame) -> DataFrame:
        return (
            join_dimension(
                with_answer(bodies).filter("usable"),
                known_localities,
                AREA_CODES,
                "left",
            )
            .withColumn(
                "new_locality", col("_known").isNull() & codes_not_null(AREA_CODES)
            )
            .withColumn(
                "boundary", when(col("new_locality"), parse_boundary(col("body")))
            )
            .drop("_known", "usable", "geometry_type")
        )

    return parse_distinct_texts(responses.drop("requested_at"), "body", decode)


def latest_response_per_point(responses: DataFrame) -> DataFrame:
    """Return the latest response for each point."""
    return last_per_key(responses, POINT_COLUMNS, ["response_id"])


def codes_not_null(codes: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{code} IS NOT NULL" for code in codes))


def _area_columns(level: str) -> list[str]:
    """Return SQL expressions that project a level onto the common area schema, with nulls for missing columns."""
    code_exprs = [
        code if code in LEVELS[level] else f"CAST(NULL AS string) AS {code}"
        for code in AREA_CODES
    ]
    locality_exprs = [
        name if level == "locality" else f"NULL AS {name}"
        for name in ("postal_code", "boundary")
    ]
    return [
        f"'{level}' AS area_level",
        *code_exprs,
        f"{level}_name AS area_name",
        *locality_exprs,
    ]


def read_stored_areas(
    read_table: Callable[[str], DataFrame], *columns: str
) -> DataFrame:
    """Read the three dimension tables by name with ``read_table`` and union them."""
    level_dfs = [
        read_table(f"{level}_dim").selectExpr(*_area_columns(level), *columns)
        for level in LEVELS
    ]
    return reduce(DataFrame.unionByName, level_dfs)


def build_area_candidates(responses: DataFrame, *columns: str) -> DataFrame:
    """Explode each response into one row per level, flagged ``complete`` if none of the level's codes is null."""
    candidates = [
        struct(
            *map(expr, _area_columns(level)), codes_not_null(codes).alias("complete")
        )
        for level, codes in LEVELS.items()
    ]
    return responses.select(*columns, inline(array(*candidates)))


def with_area_key(areas: DataFrame) -> DataFrame:
    """Add ``area``, a null-safe join key in which the null codes of lower levels compare equal."""
    return areas.withColumn("area", struct(*AREA_KEY))


def select_new_areas(
    responses: DataFrame, stored_areas: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first valid candidate for each area not yet stored, plus the rejected candidates with their reason.

    Levels are validated independently: a response can add its region even if its locality is rejected.
    """
    missing_boundary = (col("area_level") == "locality") & col("boundary").isNull()
    candidates = with_area_key(
        build_area_candidates(responses, *dict.fromkeys(["response_id", *order_by]))
    )
    candidates = (
        join_dimension(
            candidates,
            with_area_key(stored_areas).select("area"),
            ["area"],
            "left_anti",
        )
        .withColumn(
            "reject_reason",
            when(~col("complete"), "null_code").when(
                missing_boundary, "no_multipolygon"
            ),
        )
        .withColumn(
            "_refused_id", when(col("reject_reason").isNotNull(), col("response_id"))
        )
    )
    selected_areas = first_per_key(candidates, [*AREA_KEY, "_refused_id"], order_by)
    return selected_areas.select(
        *AREA_KEY,
        "area_name",
        "postal_code",
        "boundary",
        "response_id",
        "reject_reason",
    )


def with_first_request_order(
    df: DataFrame, responses: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Join each point's response to the ``order_by`` columns of the first row of ``df`` at that point."""
    return first_per_key(
        df.filter(has_point()).select(*POINT_COLUMNS, *order_by),
        POINT_COLUMNS,
        order_by,
    ).join(responses, POINT_COLUMNS)


def build_dimension_rows(selected_areas: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``select_new_areas`` into rows for each dimension and ``area_rejects``, keyed by table name."""
    tables = {
        table: accepted(selected_areas)
        .filter(col("area_level") == level)
        .withColumnRenamed("area_name", f"{level}_name")
        .select(*STORED_TABLES[table].columns, "response_id")
        for level, table in zip(LEVELS, DIMENSIONS, strict=True)
    }
    return tables | {
        "area_rejects": rejected(selected_areas, "areas", "response_id", *AREA_KEY)
    }


def pending_versions(history: DataFrame) -> DataFrame:
    """Return the versions that have coordinates but no assigned area yet."""
    return history.filter(col("region_code").isNull() & has_point())


def _join_resolved_codes(
    history: DataFrame, resolved_codes: DataFrame, how: str
) -> DataFrame:
    return salted_join(
        history,
        resolved_codes.select("listing_id", struct(*AREA_CODES).alias("_codes")),
        ["listing_id"],
        how,
    )


def versions_with_changed_codes(
    history: DataFrame, resolved_codes: DataFrame
) -> DataFrame:
    """Return the versions that ``overwrite_codes`` would change."""
    joined = _join_resolved_codes(history, resolved_codes, "inner")
    return joined.filter(~struct(*AREA_CODES).eqNullSafe(col("_codes"))).drop("_codes")


def overwrite_codes(history: DataFrame, resolved_codes: DataFrame) -> DataFrame:
    """Overwrite the three area codes on all versions of each resolved listing, even where the new code is null."""
    code_updates = {
        code: expr(f"IF(_codes IS NULL, {code}, _codes.{code})") for code in AREA_CODES
    }
    return (
        _join_resolved_codes(history, resolved_codes, "left")
        .withColumns(code_updates)
        .drop("_codes")
    )
