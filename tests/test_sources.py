"""Record files, model-file listings and location resolution on small inputs built here."""

import datetime as dt

from sommelier.operators import admission
from sommelier.sources import csv_lines, model_files

GOOD = ";".join(["7.4", "0.7", "0", "1.9", "0.076", "11", "34", "0.9978", "3.51", "0.56", "9.4", "5"])


def test_record_lines(spark):
    # Made-up lines, some deliberately damaged: a header, padding, a blank line, NA, a
    # decimal comma, too few cells, a byte-order mark, a Unicode minus and an empty cell.
    lines = [
        ("f", 1, "fixed acidity;volatile acidity;citric acid;residual sugar;chlorides;free sulfur"),
        ("f", 2, GOOD),
        ("f", 3, "  " + GOOD.replace(";", " ;\t") + "\r"),
        ("f", 4, ""),
        ("f", 5, GOOD.replace("7.4", "NA")),
        ("f", 6, GOOD.replace("7.4", "7,4")),
        ("f", 7, ";".join(GOOD.split(";")[:10])),
        ("f", 8, GOOD.replace("7.4", "﻿7.4")),
        ("f", 9, GOOD.replace("7.4", "−7.4")),
        ("f", 10, GOOD.replace("7.4", "-1e3").replace("0.7", "NaN").replace("1.9", "Infinity")),
        ("f", 11, ";".join(GOOD.split(";")[:11])),
        ("f", 12, GOOD.replace("0.076", "")),
    ]
    df = spark.createDataFrame(lines, "path string, line_no long, line string")
    good, bad = csv_lines.scan_records_csv(df)
    got = {r["line_no"]: r for r in good.collect()}
    assert sorted(got) == [2, 3, 10, 11]
    assert got[3]["fixed_acidity"] == 7.4 and got[3]["data_type"] == "wine"
    assert got[10]["fixed_acidity"] == -1000.0 and got[10]["residual_sugar"] == float("inf")
    assert sorted(r["line_no"] for r in bad.collect()) == [1, 4, 5, 6, 7, 8, 9, 12]


LISTING = [
    ("file:/drop/batch-001/linear.pmml", b"<PMML/>"),
    ("file:/drop/batch-001/graph.pb", b""),
    ("file:/drop/batch-001/UPPER.PMML", b"x"),
    ("file:/drop/batch-001/README", b"x"),
    ("file:/drop/batch-001/sub/inner.pmml", b"x"),
    ("file:/bundles/b1/saved_model.pbtxt", b"t"),
    ("file:/bundles/b1/saved_model.pb", b"b"),
    ("file:/bundles/b1/variables/variables.pb", b"v"),
]


def listing(spark):
    return spark.createDataFrame([(p, dt.datetime(2026, 3, 1), len(c), c) for p, c in LISTING],
                                 "path string, modification_time timestamp, length long, content binary")


def test_scan_model_files_takes_direct_children_only(spark):
    got = {(r["name"], r["model_type"]) for r in
           model_files.scan_model_files(listing(spark), "file:/drop/batch-001").collect()}
    assert got == {("linear", 2), ("graph", 0)}


def test_resolve_locations_picks_smallest_model_file(spark):
    log = spark.createDataFrame(
        [(1, "/bundles/b1"), (2, ""), (3, "/nowhere"), (1, "/bundles/b1")],
        "version long, location string")
    got = {r["version"]: (r["path"], r["content"]) for r in
           admission.resolve_locations(log, listing(spark)).collect()}
    assert got == {1: ("file:/bundles/b1/saved_model.pb", b"b"), 2: (None, None), 3: (None, None)}
