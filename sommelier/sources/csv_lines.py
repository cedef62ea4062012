"""Semicolon-separated record files, read as lines.

A line is good when it has at least 11 cells and each of the first 11, trimmed
of control characters and spaces at both ends, is a plain number (optional
sign, digits with an optional fraction, optional exponent) or NaN or Infinity.
Good lines become wine records with the constant key ``wine``; bad lines go to
a quarantine with their reason. Everything is built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import FEATURES

NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity)\z"
EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


# DuckDB statement of scan_records_csv (good lines) over a table or view named record_lines.
SCAN_RECORDS_CSV_SQL = """
WITH c AS (
  SELECT path, line_no,
         list_transform(string_split(line, ';'),
                        lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS cells
  FROM record_lines)
SELECT path, line_no, 'wine' AS data_type,
       CAST(cells[1] AS DOUBLE) AS fixed_acidity,
       CAST(cells[2] AS DOUBLE) AS volatile_acidity,
       CAST(cells[3] AS DOUBLE) AS citric_acid,
       CAST(cells[4] AS DOUBLE) AS residual_sugar,
       CAST(cells[5] AS DOUBLE) AS chlorides,
       CAST(cells[6] AS DOUBLE) AS free_sulfur_dioxide,
       CAST(cells[7] AS DOUBLE) AS total_sulfur_dioxide,
       CAST(cells[8] AS DOUBLE) AS density,
       CAST(cells[9] AS DOUBLE) AS pH,
       CAST(cells[10] AS DOUBLE) AS sulphates,
       CAST(cells[11] AS DOUBLE) AS alcohol
FROM c
WHERE len(cells) >= 11
  AND list_bool_and(list_transform(cells[1:11], lambda x: regexp_full_match(
        x, '[+-]?([0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity)')))
"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """path, line_no, line of text files, numbered from 1 within each file."""
    from pyspark.sql import Window
    raw = (spark.read.text(path).withColumn("path", F.input_file_name())
           .withColumn("_pos", F.monotonically_increasing_id()))
    w = Window.partitionBy("path").orderBy("_pos")
    return raw.select("path", F.row_number().over(w).cast("bigint").alias("line_no"),
                      F.col("value").alias("line"))


def labelled_records(lines: DataFrame) -> DataFrame:
    """Good lines whose 12th cell is a finite number: their records with that number as ``quality``."""
    cell = F.regexp_replace(F.try_element_at(F.split("line", ";", -1), F.lit(len(FEATURES) + 1)), EDGES, "")
    quality = F.when(cell.rlike(NUMBER), cell.try_cast("double"))
    good, _ = scan_records_csv(lines.withColumn("quality", quality), ("quality",))
    return good.filter(F.abs("quality") < float("inf"))


def scan_records_csv(lines: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(good records, bad lines) from path, line_no, line; good records also have the columns ``keep``."""
    cells = F.transform(F.split(F.col("line"), ";", -1),
                        lambda c: F.regexp_replace(c, EDGES, ""))
    parsed = lines.select("path", "line_no", "line", *keep, cells.alias("_c"))
    first = [F.try_element_at(F.col("_c"), F.lit(i + 1)) for i in range(len(FEATURES))]
    numeric = F.size("_c") >= len(FEATURES)
    for c in first:
        numeric = numeric & F.coalesce(c.rlike(NUMBER), F.lit(False))
    reason = (F.when(F.trim(F.col("line")) == "", "blank line")
              .when(F.size("_c") < len(FEATURES), "fewer than 11 cells")
              .when(~numeric, "a cell of the first 11 is not a number"))
    tagged = parsed.withColumn("_reason", reason)
    good = tagged.filter(F.col("_reason").isNull()).select(
        "path", "line_no", F.lit("wine").alias("data_type"),
        *[c.try_cast("double").alias(name) for c, name in zip(first, FEATURES)], *keep)
    bad = tagged.filter(F.col("_reason").isNotNull()).select(
        "path", "line_no", "line", F.col("_reason").alias("reason"))
    return good, bad
