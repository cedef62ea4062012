"""Records of a key are packed together before keyed serving groups them."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa

from sommelier.streaming import keyed
from sommelier.tables import FEATURES


def union_rows(keys, kind=keyed.RECORD):
    """Made-up union rows, one for each key, with large numbers and some missing ones."""
    n = len(keys)
    plain = {f.name: [None] * n for f in keyed.UNION_FIELDS}
    own = {"kind": pa.array([kind] * n, pa.int32()), "data_type": pa.array(keys, pa.string()),
           "ts": pa.array(range(n), pa.timestamp("us", tz="UTC")), "seq": pa.array(range(n), pa.int64()),
           "id_a": pa.array([2**60 + i for i in range(n)], pa.int64()), "id_b": pa.array([None] * n, pa.int64()),
           "model_type": pa.array([2] * n, pa.int32()), "content": pa.array([b"model"] * n, pa.binary()),
           "valid": pa.array([i % 2 == 0 for i in range(n)]), "seed_usage": pa.array([7] * n, pa.int64()),
           **{f: pa.array([None if i % 5 == 0 else i + 0.5 for i in range(n)], pa.float64()) for f in FEATURES}}
    return pa.RecordBatch.from_pydict({**plain, **own})


def pack(batches, salts=4):
    return pd.concat([b.to_pandas() for b in keyed.make_packer(salts)(batches)], ignore_index=True)


def test_small_keys_take_one_row_and_one_group_and_large_keys_are_spread():
    keys = ["large"] * 4000 + [f"small{i % 50}" for i in range(500)]
    draw = np.random.default_rng(0)
    draw.shuffle(keys)
    packed = pack([union_rows(keys[:2000]), union_rows(keys[2000:])])
    rows = Counter(packed["data_type"])
    assert rows.pop("large") == 4 and len(rows) == 50 and set(rows.values()) == {1}
    assert set(packed.loc[packed["data_type"] != "large", "_salt"]) == {0}
    assert sorted(packed.loc[packed["data_type"] == "large", "_salt"]) == [0, 1, 2, 3]


def test_packed_records_come_back_whole():
    keys = ["a", "b", "a", None, "b", "a", "c"]
    found = {}
    for (key,), rows in pack([union_rows(keys)]).groupby(["data_type"], dropna=False):
        for frame in keyed.unpacked([rows]):
            assert set(frame["kind"]) == {keyed.RECORD} and set(frame["id_b"]) == {keyed.NULL}
            for ts, id_a, alcohol in zip(frame["ts"], frame["id_a"], frame["alcohol"]):
                found[int(ts)] = (None if pd.isna(key) else key, int(id_a), float(alcohol))
    assert {at: row[:2] for at, row in found.items()} == {i: (key, 2**60 + i) for i, key in enumerate(keys)}
    assert [i for i, row in found.items() if np.isnan(row[2])] == [0, 5] and found[3][2] == 3.5


def test_admitted_models_reach_every_group_and_their_usage_one():
    packed = pack([union_rows(["a", "b", "c"], keyed.MODEL)], salts=3)
    assert sorted(zip(packed["data_type"], packed["_salt"])) == [(k, s) for k in "ac" for s in range(3)]
    usage = [int(frame["seed_usage"].sum()) for _, rows in packed.groupby("_salt") for frame in keyed.unpacked([rows])]
    assert usage == [14, 0, 0] and set(packed["content"]) == {b"model"}


def test_large_models_are_copied_for_every_group_a_few_at_a_time():
    rows = union_rows(["a", "b"] * 100, kind=keyed.MODEL)
    content = pa.array([b"x" * 50_000] * rows.num_rows, pa.binary())
    rows = rows.set_column(rows.schema.get_field_index("content"), "content", content)
    packed = list(keyed.make_packer(8)([rows]))
    assert sum(b.num_rows for b in packed) == 800 and max(b.nbytes for b in packed) < 5_000_000
