"""Fixed wire bytes for the record and model messages."""

import math
import struct

import pyarrow as pa

from sommelier.functions import protobuf


def decode_records(hexes):
    out = protobuf.decode_record_values(pa.array([bytes.fromhex(h) for h in hexes], pa.binary()))
    return pa.table(out).to_pylist()


def test_record_with_one_feature_and_key():
    row = decode_records(["09000000000000f03f620161"])[0]
    assert row["ok"] and row["data_type"] == "a"
    assert row["fixed_acidity"] == 1.0 and row["alcohol"] == 0.0


def test_empty_record_is_all_defaults():
    row = decode_records([""])[0]
    assert row["ok"] and row["data_type"] == "" and row["pH"] == 0.0


def test_truncated_record_fails_with_nulls():
    row = decode_records(["0900"])[0]
    assert not row["ok"] and row["data_type"] is None and row["density"] is None


def test_repeated_field_takes_last_value_and_order_does_not_matter():
    first = "09" + struct.pack("<d", 2.0).hex()
    again = "09" + struct.pack("<d", 3.0).hex()
    key = "620162"
    row = decode_records([key + first + again])[0]
    assert row["ok"] and row["fixed_acidity"] == 3.0 and row["data_type"] == "b"


def decode_models(hexes):
    out = protobuf.decode_model_values(pa.array([bytes.fromhex(h) for h in hexes], pa.binary()))
    return pa.table(out).to_pylist()


def test_model_messages():
    rows = decode_models(["0a016d1a016120022a00", "0a016d1a0161200132022f78", "0a016d", "20092a0178"])
    assert rows[0]["model_type"] == 2 and rows[0]["content"] == b"" and rows[0]["location"] is None
    assert rows[1]["model_type"] == 1 and rows[1]["content"] is None and rows[1]["location"] == "/x"
    assert rows[2]["model_type"] == 0 and rows[2]["content"] is None and rows[2]["location"] == ""
    assert rows[3]["model_type"] == 9 and rows[3]["content"] == b"x"


def test_encode_record_canonical_bytes_and_round_trip():
    feats = [1.0, None, -0.0, math.nan] + [0.0] * 7
    raw = protobuf.encode_record(feats, "a")
    assert raw.hex().startswith("09000000000000f03f19" + "0000000000000080")
    row = protobuf.decode_record_values(pa.array([raw]))
    back = pa.table(row).to_pylist()[0]
    assert back["fixed_acidity"] == 1.0 and back["volatile_acidity"] == 0.0
    assert math.copysign(1.0, back["citric_acid"]) == -1.0
    assert math.isnan(back["residual_sugar"]) and back["data_type"] == "a"


def test_encode_model_omits_defaults_and_keeps_empty_content():
    assert protobuf.encode_model_row("m", "", "a", 2, b"", None).hex() == "0a016d1a016120022a00"
    assert protobuf.encode_model_row("m", "", "", 0, None, "").hex() == "0a016d3200"
    negative = protobuf.encode_model_row("", "", "", -1, None, None)
    assert negative.hex() == "20" + "ff" * 9 + "01"


def test_batch_encoder_equals_row_encoder():
    rows = [([None, 0.0, -0.0, math.nan, 1.5] + [2.0 ** k for k in range(6)], "rosé"),
            ([0.0] * 11, ""), ([1e9] * 11, None), ([math.inf, -1.0] + [0.0] * 9, "x" * 300)]
    feats = [pa.array([r[0][j] for r in rows], pa.float64()) for j in range(11)]
    keys = pa.array([r[1] for r in rows], pa.string())
    assert protobuf.encode_record_batch(feats, keys).to_pylist() == \
        [protobuf.encode_record(f, k) for f, k in rows]


def test_batch_decoder_equals_protobuf_runtime():
    import random
    rng = random.Random(11)
    keys = ["wine", "rosé", "", " wine", "x" * 130]

    def message():
        parts = []
        for _ in range(rng.randint(0, 14)):
            r = rng.random()
            if r < 0.7:
                value = rng.choice([0.0, -0.0, math.nan, 1.5, 1e9, -1.0, math.inf, rng.random()])
                parts.append(bytes([(rng.randint(1, 11) << 3) | 1]) + struct.pack("<d", value))
            elif r < 0.85:
                raw = rng.choice(keys).encode()
                parts.append(b"\x62" + protobuf._varint(len(raw)) + raw)
            elif r < 0.9:
                parts.append(b"\x68\x05")  # an unknown field 13
            elif r < 0.93:
                parts.append(b"\x62\x02\xff\xfe")  # made-up invalid UTF-8 in the key
            else:
                parts.append(bytes(rng.getrandbits(8) for _ in range(rng.randint(1, 5))))
        raw = b"".join(parts)
        return raw[:rng.randint(0, len(raw) - 1)] if raw and rng.random() < 0.1 else raw

    values = pa.array([message() for _ in range(3000)] + [None, b""], pa.binary())
    fast = protobuf.decode_record_values(values)
    slow = protobuf.decode_record_values_runtime(values)
    for name in fast:
        for x, y in zip(fast[name].to_pylist(), slow[name].to_pylist()):
            if isinstance(x, float) and isinstance(y, float):
                assert (math.isnan(x) and math.isnan(y)) or struct.pack("<d", x) == struct.pack("<d", y)
            else:
                assert x == y
