"""Model admission: which model updates load and may serve.

A model may serve only when it is sent inline and loads: a PMML document of a
served family, or a frozen graph that defines the feed and fetch nodes. Kind 1
(saved bundle) has no factory, and unknown kind codes are rejected. A model that
fails admission changes nothing downstream, so admission runs before any join.

The check parses each distinct version once, in an Arrow-batched pandas UDF
spread over the model log's partitions.
"""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions import graph, pmml

MODEL_KINDS = {0: "graph", 1: "bundle", 2: "pmml"}


def admit(model_type, content, location) -> tuple[bool, str | None]:
    """(valid, reason) for one model update."""
    if model_type not in MODEL_KINDS:
        return False, f"unknown model kind code {model_type}"
    if model_type == 1:
        return False, "no factory for saved model bundles"
    if content is None:
        where = "''" if location == "" else repr(location)
        return False, f"sent by location {where}; only inline models load"
    try:
        if model_type == 2:
            pmml.load(content)
        else:
            graph.check(content)
    except (pmml.PmmlError, graph.GraphError) as exc:
        return False, str(exc) or "does not load"
    except Exception as exc:  # any other failure to load is a rejection too
        return False, f"does not load: {type(exc).__name__}: {exc}"
    return True, None


def describe(model_type, content) -> tuple[str | None, int | None, str | None]:
    """(family, input count, functionName) for the catalogue."""
    if model_type == 0:
        return "graph", None, None
    if model_type == 1:
        return "bundle", None, None
    if model_type != 2 or content is None:
        return None, None, None
    try:
        root = pmml.parse_xml(content)
    except pmml.PmmlError:
        return None, None, None
    model = pmml.top_model(root)
    if model is None:
        return None, None, None
    info = pmml.doc_info(root)
    return info.family, len(info.inputs), info.function_name


INSPECTION = T.StructType([T.StructField("valid", T.BooleanType()),
                           T.StructField("reason", T.StringType()),
                           T.StructField("family", T.StringType()),
                           T.StructField("inputs", T.IntegerType()),
                           T.StructField("function", T.StringType())])


@pandas_udf(INSPECTION)
def inspect_models(model_type: pd.Series, content: pd.Series, location: pd.Series) -> pd.DataFrame:
    rows = []
    for mt, ct, loc in zip(model_type, content, location):
        mt = None if pd.isna(mt) else int(mt)
        ct = None if ct is None else bytes(ct)
        loc = None if loc is None or (isinstance(loc, float) and pd.isna(loc)) else loc
        valid, reason = admit(mt, ct, loc)
        family, inputs, function = describe(mt, ct)
        rows.append((valid, reason, family, inputs, function))
    out = pd.DataFrame(rows, columns=["valid", "reason", "family", "inputs", "function"])
    out["inputs"] = out["inputs"].astype("Int32")
    return out


def distinct_versions(model_log: DataFrame) -> DataFrame:
    """One row per version; repeated deliveries of a version are identical copies."""
    return model_log.dropDuplicates(["version"])


def admission_table(model_log: DataFrame) -> DataFrame:
    """version, valid, reason, family, inputs, function: each distinct version parsed once.

    The result holds no model bytes, one short row per version, and is kept
    (memory, then disk) so that the several actions of one job (interval
    bounds, the broadcast size check, the job itself) parse each document once.
    """
    d = distinct_versions(model_log.select("version", "model_type", "content", "location"))
    info = inspect_models(F.col("model_type"), F.col("content"), F.col("location"))
    return (d.select("version", info.alias("_i")).select("version", "_i.*")
            .persist(StorageLevel.MEMORY_AND_DISK))


def inspected(model_log: DataFrame) -> DataFrame:
    """Distinct versions with ``valid``, ``reason``, ``family`` and ``inputs``."""
    return distinct_versions(model_log).join(admission_table(model_log), "version")


def admit_models(model_log: DataFrame) -> DataFrame:
    """version, data_type, valid, reason for every distinct version."""
    return inspected(model_log).select("version", "data_type", "valid", "reason")


def admitted(model_log: DataFrame) -> DataFrame:
    """Admitted distinct versions with all model_log columns."""
    return inspected(model_log).filter(F.col("valid")).drop("valid", "reason")


# DuckDB statement of resolve_locations over tables or views named model_log and model_files.
RESOLVE_LOCATIONS_SQL = """
WITH v AS (SELECT DISTINCT version, location FROM model_log WHERE location IS NOT NULL),
f AS (SELECT path, content,
             regexp_extract(regexp_replace(path, '^file:', ''), '^(.*)/([^/]+)$', 1) AS folder,
             regexp_extract(regexp_replace(path, '^file:', ''), '^(.*)/([^/]+)$', 2) AS name
      FROM model_files),
c AS (SELECT folder, min(path) AS path, arg_min(content, path) AS content FROM f
      WHERE name <> '' AND (suffix(name, 'pb') OR suffix(name, 'pbtxt')) GROUP BY folder)
SELECT v.version, v.location, c.path, c.content
FROM v LEFT JOIN c ON v.location = c.folder AND v.location <> ''
"""


def resolve_locations(model_log: DataFrame, model_files: DataFrame) -> DataFrame:
    """For models given by location, the model file chosen from that folder.

    A file is in the location's folder when its path without ``file:`` is the
    location, '/', and a name without '/'. Of the files whose name ends in
    ``pb`` or ``pbtxt``, the smallest path in byte order is chosen; path and
    content are null when there is none. Both sides are joined on the folder,
    so the listing is never collected.
    """
    located = (distinct_versions(model_log.select("version", "location"))
               .filter(F.col("location").isNotNull()))
    local = F.regexp_replace(F.col("path"), "^file:", "")
    files = (model_files
             .select("path", "content",
                     F.regexp_extract(local, r"^(.*)/([^/]+)$", 1).alias("folder"),
                     F.regexp_extract(local, r"^(.*)/([^/]+)$", 2).alias("file_name"))
             .filter(F.col("file_name").rlike(r"(pb|pbtxt)$") & (F.col("file_name") != ""))
             .groupBy("folder")
             .agg(F.min_by(F.struct("path", "content"), F.col("path")).alias("chosen")))
    joined = located.join(files, (located.location == files.folder) & (located.location != ""),
                          "left")
    return joined.select("version", "location", F.col("chosen.path").alias("path"),
                         F.col("chosen.content").alias("content"))
