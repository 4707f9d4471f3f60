"""Avro encoding expressions against the plain-Python codec and the specification's example bytes."""

import random
import struct

from pyspark.sql import functions as F

import pyarrow as pa

from tally.functions import avro
from tally.plans.messages import encodable, encode_records

FIELDS = [("i", "int", False), ("l", "long", False), ("f", "float", False), ("s", "string", False),
          ("u", "string", True)]


def _random_rows(n=400, seed=7):
    rnd = random.Random(seed)
    edges_int = [0, 1, -1, 63, -64, 64, 2**31 - 1, -(2**31)]
    edges_long = [0, -1, 2**62, -(2**62), 2**63 - 1, -(2**63), 4_611_686_018_427_387_966]
    alphabet = "aZ 09,'\"é漢😀\n"
    rows = []
    for i in range(n):
        i32 = rnd.choice(edges_int) if i % 5 == 0 else rnd.randint(-(2**31), 2**31 - 1)
        i64 = rnd.choice(edges_long) if i % 4 == 0 else rnd.randint(-(2**63), 2**63 - 1)
        f = rnd.choice([0.0, -0.0, 1e-40, 3.4e38, float("inf"), -2.5]) if i % 7 == 0 else rnd.uniform(-1e6, 1e6) * 10 ** rnd.randint(-30, 30)
        s = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30)))
        u = None if i % 3 == 0 else s[::-1] * rnd.randint(0, 12)
        rows.append((i32, i64, f, s, u))
    return rows


def test_vectorised_encoding_matches_codec(spark):
    rows = _random_rows()
    batch = pa.RecordBatch.from_arrays([pa.array([r[j] for r in rows]) for j in range(5)], names=[f[0] for f in FIELDS])
    want = [avro.encode_record(FIELDS, list(r)) for r in rows]
    assert avro.encode_arrow(batch, FIELDS).to_pylist() == want
    df = spark.createDataFrame(rows, "i int, l long, f double, s string, u string").withColumn("k", F.monotonically_increasing_id())
    cols = {n: F.col(n) for n, _, _ in FIELDS}
    cols["f"] = F.col("f").cast("float")
    got = {r.k: bytes(r.value) for r in encode_records(df, FIELDS, cols, ["k"]).collect()}
    keys = [r.k for r in df.select("k").collect()]
    assert [got[k] for k in keys] == want
    for r, b in zip(rows, want):
        d = avro.decode_record(FIELDS, b)
        assert d[0] == r[0] and d[1] == r[1] and d[3] == r[3] and d[4] == r[4]
        assert d[2] == struct.unpack("<f", struct.pack("<f", r[2]))[0]


def test_out_of_range_int_is_not_encodable(spark):
    df = spark.createDataFrame([(2**31,), (-(2**31),), (None,)], "i long")
    ok = [r.ok for r in df.select(encodable([("i", "int", False)], {"i": F.col("i")}).alias("ok")).collect()]
    assert ok == [False, True, False]


def test_vectorised_decoding_matches_codec():
    # Records of every type, whole, cut short, lengthened and with changed bytes.
    rnd = random.Random(9)
    fields = [*FIELDS, ("d", "double", True), ("b", "boolean", False), ("n", "long", True)]
    payloads = [None, b"", b"\0", b"\x80" * 40, b"\xff" * 12]
    for row in _random_rows(3000, seed=2):
        record = avro.encode_record(fields, [*row, rnd.choice([None, 1.5, -2e300]), rnd.random() < 0.5, rnd.choice([None, 5])])
        damage = rnd.randint(0, 5)
        if damage == 1:
            record = record[: rnd.randint(0, len(record))]
        elif damage == 2:
            record += bytes([rnd.randint(0, 255)])
        elif damage > 3:
            at = rnd.randrange(len(record))
            record = record[:at] + bytes([rnd.randint(0, 255)]) + record[at + 1 :]
        payloads.append(record)
    framed = [p if p is None else b"head" + p for p in payloads] + [b"hea"]
    columns, errors = avro.decode_arrow(pa.array(framed, pa.binary())[1:], fields, skip=4)
    got = list(zip(*(c.to_pylist() for c in columns), errors.to_pylist()))
    seen = set()
    for payload, row in zip(payloads[1:], got):
        try:
            want = (*avro.decode_record(fields, payload), None)
        except avro.AvroError as e:
            want = (*[None] * len(fields), str(e))
        seen.add(want[-1])
        assert repr(row) == repr(want)
    assert got[-1][-1] == "value too short" and len(seen) >= 8
    assert avro.decode_arrow(pa.array([None], pa.binary()), fields)[1].to_pylist() == ["null value"]
    assert [len(c) for c in avro.decode_arrow(pa.array([], pa.binary()), fields)[0]] == [0] * len(fields)
