"""What a large group costs the stateful function of keyed serving."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd

from sommelier.streaming import keyed
from sommelier.tables import FEATURES

# A made-up model that predicts 3 plus the density.
MODEL = b"""<PMML version="4.3" xmlns="http://www.dmg.org/PMML-4_3"><Header/>
<DataDictionary><DataField name="density" optype="continuous" dataType="double"/>
<DataField name="quality" optype="continuous" dataType="double"/></DataDictionary>
<RegressionModel functionName="regression"><MiningSchema><MiningField name="density"/>
<MiningField name="quality" usageType="target"/></MiningSchema>
<RegressionTable intercept="3.0"><NumericPredictor name="density" coefficient="1.0"/></RegressionTable>
</RegressionModel></PMML>"""


def frames(n, size=10_000):
    """Made-up records of one key in no order of time."""
    draw = np.random.default_rng(0)
    for at in range(0, n, size):
        yield pd.DataFrame({
            "kind": np.full(size, keyed.RECORD), "ts": pd.to_datetime(draw.integers(10**9, 10**15, size), unit="us"),
            "seq": np.arange(at, at + size), "id_a": np.arange(at, at + size), "id_b": np.full(size, np.nan),
            "valid": None, **{f: draw.random(size) for f in FEATURES}})


def test_features_of_a_large_group_are_held_once():
    n = 1_000_000
    tracemalloc.start()
    records, _ = keyed._sorted_rows(frames(n))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(records["ts"]) == n
    assert peak < 1.9 * n * 8 * len(FEATURES)


def test_features_of_a_large_group_need_not_fit_in_memory():
    n = 1_000_000
    tracemalloc.start()
    records, _ = keyed._sorted_rows(frames(n))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    sent = pd.concat(frames(n))
    at = np.arange(0, n, 997)
    found = records["x"].take(records["order"][at])
    assert (found == sent[list(FEATURES)].to_numpy()[records["id_a"][at]]).all()
    assert peak < 0.9 * n * 8 * len(FEATURES)


def test_scored_rows_are_handed_on_in_parts_and_belong_to_their_records():
    n = 3 * keyed.SEGMENT_ROWS + 10_000
    model = pd.DataFrame({"kind": [keyed.MODEL], "ts": pd.to_datetime([0], unit="us"), "seq": [1], "id_a": [1],
                          "id_b": [None], "model_type": [2], "content": [MODEL], "valid": [True]})
    kept = []
    state = SimpleNamespace(exists=False, update=kept.append)
    process = keyed.make_processor({"density": "density"})
    out = list(process(("wine", 0), [model, *frames(n)], state))
    assert max(map(len, out)) <= keyed.SEGMENT_ROWS and len(kept) == 1
    found = pd.concat(out)
    sent = pd.concat(frames(n)).set_index("id_a")
    assert found["ts"].is_monotonic_increasing and sorted(found["id_a"]) == list(range(n))
    assert np.allclose(found["prediction"].to_numpy(float), 3 + sent["density"].loc[found["id_a"]].to_numpy())
