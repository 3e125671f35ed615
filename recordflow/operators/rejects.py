"""Fault isolation: invalid rows get a ``reject_reason`` and are routed to a reject table instead of failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(col("reject_reason").isNull()).drop(
        "reject_reason", "reject_fatal"
    )


def rejected(df: DataFrame, stage: str, *id_cols: str) -> DataFrame:
    """Return the rows for a reject table, with the stage, the identifying columns and the reject reason."""
    reject_cols = [
        column for column in ("reject_reason", "reject_fatal") if column in df.columns
    ]
    return df.filter(col("reject_reason").isNotNull()).select(
        lit(stage).alias("stage"), *id_cols, *reject_cols
    )
