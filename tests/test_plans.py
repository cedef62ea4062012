"""Plan checks: single models stay in generated code, broadcast serving moves no records."""

import pytest

from sommelier import tables
from sommelier.operators import asof, scoring


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    return (tables.table(spark, folder, "wine_records"), tables.table(spark, folder, "model_log"),
            tables.field_map(spark, folder))


@pytest.mark.parametrize("kind", ["RegressionModel", "GeneralRegressionModel", "TreeRegression",
                                  "TreeClassification"])
def test_single_models_run_without_python(inputs, kind):
    records, log, fmap = inputs
    p = plan(scoring.score_single(records, log, fmap, kind))
    assert "ArrowEvalPython" not in p and "MapInArrow" not in p and "PythonMapInArrow" not in p
    assert "WholeStageCodegen" in p or "*(" in p


def test_broadcast_join_does_not_shuffle_records(inputs):
    records, log, _ = inputs
    p = plan(asof.asof_join_broadcast(records, log))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_keyed_join_is_a_sort_merge_join_on_key_and_bucket(inputs):
    records, log, _ = inputs
    p = plan(asof.asof_join_keyed(records, log))
    assert "SortMergeJoin" in p and "_rb" in p
