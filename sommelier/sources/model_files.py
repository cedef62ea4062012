"""Folders of model files, as listed by Spark's ``binaryFile`` source.

A listing has ``path`` (a file URI), ``modification_time``, ``length`` and
``content``. Files directly inside a folder whose names end in ``.pmml`` become
PMML models (kind 2) and files ending in ``.pb`` frozen graphs (kind 0), named
after the file without that ending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# DuckDB statement of scan_model_files (every folder) over a table or view named model_files.
SCAN_MODEL_FILES_SQL = """
WITH f AS (SELECT path, content, modification_time,
                  regexp_extract(path, '^(.*)/([^/]+)$', 1) AS folder,
                  regexp_extract(path, '^(.*)/([^/]+)$', 2) AS file
           FROM model_files)
SELECT path,
       CASE WHEN suffix(file, '.pmml') THEN file[1:length(file) - 5]
            ELSE file[1:length(file) - 3] END AS name,
       'wine' AS data_type,
       CASE WHEN suffix(file, '.pmml') THEN 2 ELSE 0 END AS model_type,
       content, modification_time
FROM f WHERE (suffix(file, '.pmml') OR suffix(file, '.pb')) AND folder <> ''
"""


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files of ``folder`` (not recursive) as a listing."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)


def scan_model_files(listing: DataFrame, folder: str | None = None,
                     data_type: str = "wine") -> DataFrame:
    """path, name, data_type, model_type, content, modification_time per model file."""
    parts = F.regexp_extract("path", r"^(.*)/([^/]+)$", 1), F.regexp_extract("path", r"^(.*)/([^/]+)$", 2)
    df = listing.select("path", "content", "modification_time", parts[0].alias("_folder"),
                        parts[1].alias("_file"))
    if folder is not None:
        df = df.filter(F.col("_folder") == folder.rstrip("/"))
    kind = (F.when(F.col("_file").endswith(".pmml"), F.lit(2))
            .when(F.col("_file").endswith(".pb"), F.lit(0)))
    name = (F.when(kind == 2, F.expr("substring(_file, 1, length(_file) - 5)"))
            .when(kind == 0, F.expr("substring(_file, 1, length(_file) - 3)")))
    return (df.filter(kind.isNotNull() & (F.col("_folder") != ""))
            .select("path", name.alias("name"), F.lit(data_type).alias("data_type"),
                    kind.cast("int").alias("model_type"), "content", "modification_time"))
