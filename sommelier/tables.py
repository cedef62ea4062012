"""Reading the input tables by name from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEATURES = (
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "pH", "sulphates", "alcohol",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def field_map(spark: SparkSession, folder: str) -> dict[str, str]:
    """The map from names used inside models to record columns.

    It has one entry per model field name (a unique column), bounded by the
    names models may use for the record's columns, so it is read to the driver
    and passed to the scorers in their closures.
    """
    rows = table(spark, folder, "field_names").select("model_field", "record_field").collect()
    return {r["model_field"]: r["record_field"] for r in rows}
