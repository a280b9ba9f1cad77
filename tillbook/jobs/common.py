"""Helpers shared by all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.sources.folders import create_scratch_folder


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast computed decimal columns to double once all arithmetic is done. The stored `price` column keeps its type."""
    decimal_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, DecimalType) and f.name != "price"
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def format_small_ranking(df: DataFrame) -> DataFrame:
    """Apply `cast_decimals_to_double` and cast `position` to int, for rankings of cities, categories or labels."""
    return cast_decimals_to_double(df).withColumn(
        "position", F.col("position").cast("int")
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return create_scratch_folder(spark) if output_dir is None else output_dir
