"""Column functions: strict JSON, field text, event time, routing and hashing."""

from pyspark.sql import functions as F

from rowtide.functions import json as J
from rowtide.functions.routing import java_string_hash, route_by_hash, route_by_initial
from rowtide.functions.times import format_clock_time, wire_time_ms
from rowtide.operators.records import event_time_kind

T = "2024-01-01T00:00:00.000-0400"


def _rows(spark, values, schema="value binary"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_strict_json_rejects_trailing_text_and_bad_bytes(spark):
    cases = {
        b'{"a":1}': True, b' {"a":1}\n': True, b"null": True, b'"s"': True, b"42": True,
        b"[1,{\"b\":[]}]": True, b'{"a":"}"}': True,
        b'{"a":1} x': False, b'{"a":1}}': False, b'{"a":1}{"b":2}': False, b"[1]]": False,
        b'"a" "b"': False, b"1 2": False, b"{bad": False, b"": False, b"\xff\xfe": False,
        b'{"a":1,}': False, b'{"ID":36,"USERN': False,
    }
    df = _rows(spark, list(cases)).select("value", J.strict_json(F.col("value")).isNotNull().alias("ok"))
    got = {bytes(r.value): r.ok for r in df.collect()}
    assert got == cases


def test_bad_json_reason(spark):
    df = _rows(spark, [None, b"null", b"\xff", b"{bad", b'{"a":1}']).select(
        J.bad_json_reason(F.col("value")).alias("r"))
    assert [r.r for r in df.collect()] == [None, None, "not_utf8", "not_json", None]


# Irregular values in arrival order, with the name and partition they must give.
IRREGULAR = [
    (b"null", "", "null_value", 0),
    (b'{"USERNAME":"uma","MODIFIED":"junk"}', "uma", "string", 2),
    (b'{"MODIFIED":"' + T.encode() + b'"}', "", "missing", 0),
    (b'{"USERNAME":{"a":1}}', "", "object", 0),
    (b'{"USERNAME":[1]}', "", "array", 0),
    (b'{"USERNAME":null}', "null", "null", 1),
    (b'{"USERNAME":42}', "42", "number", 3),
    (b'{"USERNAME":true}', "true", "boolean", 2),
    (b'{"username":"zoe"}', "", "missing", 0),
    (b'{"USERNAME":" alice "}', " alice ", "string", 3),
]


def test_field_text_and_kind(spark):
    df = _rows(spark, [v for v, *_ in IRREGULAR]).withColumn("v", J.strict_json(F.col("value")))
    out = df.select(J.field_text(F.col("v"), "USERNAME").alias("n"),
                    J.field_kind(F.col("v"), "USERNAME").alias("k"),
                    route_by_initial(J.field_text(F.col("v"), "USERNAME")).alias("p")).collect()
    assert [(r.n, r.k, r.p) for r in out] == [(n, k, p) for _, n, k, p in IRREGULAR]


def test_event_time_parsing(spark):
    cases = [
        ("2025-03-05T10:00:00.000-0400", 1741183200000),
        ("2024-01-01T00:00:07.179-0400", 1704081607179),
        ("1969-12-31T23:59:59.000+0000", -1000),
        ("2024-01-01T00:00:00.000Z", None),
        ("2025-03-32T10:00:00.000-0400", None),
        ("2025-03-05T10:00:00.000-0400 extra", None),
        ("", None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r.ms for r in df.select(wire_time_ms(F.col("s")).alias("ms")).collect()]
    assert got == [ms for _, ms in cases]


def test_event_time_kind(spark):
    vals = [b'{"MODIFIED":null}', b'{"MODIFIED":5}', b'{"x":1}', b'{"MODIFIED":"Z"}',
            b'{"MODIFIED":"' + T.encode() + b'"}']
    df = _rows(spark, vals).withColumn("v", J.strict_json(F.col("value")))
    got = [r.k for r in df.select(event_time_kind(F.col("v")).alias("k")).collect()]
    assert got == ["null", "not_string", "missing", "unparsable", None]


# Routing table: name, partition by initial, 32-bit hash of the upper-cased name, pmod 4.
ROUTES = [
    ("alice", 0, 62365280, 0), ("Grace", 0, 68077464, 0), ("heidi", 1, 68621425, 1),
    ("Niaj", 1, 2395940, 0), ("olivia", 2, -1960817054, 2), ("Uma", 2, 84137, 1),
    ("victor", 3, -1763364025, 3), ("Zoe", 3, 89008, 0), ("9lives", 3, 1704308814, 2),
    (" alice", 3, 978498112, 0), ("émile", 3, 187994206, 2), ("ßeta", 2, 79193874, 2),
    ("null", 1, 2407815, 3), ("", 0, 0, 0),
]


def test_routing_rules(spark):
    df = spark.createDataFrame([(n,) for n, *_ in ROUTES], "name string")
    out = df.select(route_by_initial(F.col("name")).alias("i"),
                    java_string_hash(F.upper(F.col("name"))).alias("h"),
                    route_by_hash(F.col("name")).alias("p")).collect()
    assert [(r.i, r.h, r.p) for r in out] == [(i, h, p) for _, i, h, p in ROUTES]


def test_hash_counts_surrogate_pairs(spark):
    name = "a\U0001F600"
    expected = 0
    for unit in name.encode("utf-16-be").hex(" ", 2).split():
        expected = (expected * 31 + int(unit, 16)) & 0xFFFFFFFF
    expected = expected - (1 << 32) if expected >= 1 << 31 else expected
    got = spark.createDataFrame([(name,)], "n string").select(
        java_string_hash(F.col("n")).alias("h")).first().h
    assert got == expected


def test_format_clock_time_drops_micros_and_keeps_digits(spark):
    df = spark.sql("select timestamp_ntz'2024-01-01 00:00:07.179575' t, "
                   "cast(null as timestamp_ntz) n")
    r = df.select(format_clock_time(F.col("t")).alias("a"), format_clock_time(F.col("n")).alias("b")).first()
    assert r.a == "2024-01-01T00:00:07.179-0400" and r.b is None


def test_container_fields_keep_key_order(spark):
    df = _rows(spark, [b'{"USERNAME":{"z":1,"a":[2,{"y":3,"b":4}]}}'])
    v = J.strict_json(F.col("value"))
    out = df.select(J.field_text_or_null(v, "USERNAME", F.col("value").cast("string")).alias("t")).first()
    assert out.t == '{"z":1,"a":[2,{"y":3,"b":4}]}'


def test_key_is_the_whole_text(spark):
    from rowtide.operators.records import key_id

    keys = spark.createDataFrame([(1, bytearray(b"12")), (2, bytearray(b"12\n")), (3, bytearray(b"-7")), (4, None)], "n int, key binary")
    assert {r.n: r.id for r in keys.select("n", key_id(keys.key).alias("id")).collect()} == {1: 12, 2: None, 3: -7, 4: None}
