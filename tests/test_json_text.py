"""JSON read and edited as it was written: number texts, integers, cut fields."""

import json

from pyspark.sql import functions as F

from change_rows import change_row, frame
from rowtide.functions.json_text import without_member
from rowtide.plans import folder_jobs as J
from rowtide.plans import record_views as V

# Made-up values with the name each must give.
NUMBERS = [
    ('{"USERNAME":1.50}', "1.50"), ('{"USERNAME":1e2}', "1e2"), ('{"USERNAME":-0.0}', "-0.0"),
    ('{"USERNAME": 12345678901234567890123456789012345678901234567890 }',
     "12345678901234567890123456789012345678901234567890"),
    ('{"a":{"USERNAME":1},"t":"\\"USERNAME\\":2","USERNAME":3.0,"z":[{"USERNAME":4}]}', "3.0"),
    ('{"USER\\u004eAME":7.10}', "7.10"), ('{"USERNAME":1,"USERNAME":2.0}', "2.0"),
]


def test_number_names_are_given_as_written(spark):
    df = frame(spark, [change_row(i, v) for i, (v, _) in enumerate(NUMBERS)])
    got = {r.offset: (r.name, r.kind) for r in V.json_field_text(df).collect()}
    assert got == {i: (name, "number") for i, (_, name) in enumerate(NUMBERS)}


def test_only_json_integers_are_ids(spark):
    values = {'{"ID":7}': 7, '{"ID":7.0}': None, '{"ID":7e0}': None, '{"ID":-3,"x":7.0}': -3,
              '{"ID":"7"}': None, '{"I\\u0044":7.0}': None, '{"I\\u0044":8}': 8, '{"x":1}': None}
    df = frame(spark, [change_row(i, v) for i, v in enumerate(values)])
    for view, column in ((V.json_decode_records, "ID"), (V.topic_to_flat_table, "id")):
        got = {r["offset"]: r[column] for r in view(df).collect()}
        assert got == dict(enumerate(values.values())), column


def test_cut_field_leaves_all_other_text():
    cases = {
        '{"PASSWORD":"x"}': "{}", "{}": "{}", ' { "a" : 1.50 } ': ' { "a" : 1.50 } ',
        '{"a":1e400,"PASSWORD":[1,{"b":"}"}],"c":"\\ud800"}': '{"a":1e400,"c":"\\ud800"}',
        '{"PASSWORD":1, "a":{"PASSWORD":2} , "PASSWORD":3}': '{ "a":{"PASSWORD":2} }',
        '{"PASS\\u0057ORD":"x","d":0.12345678901234567890}': '{"d":0.12345678901234567890}',
    }
    for text, want in cases.items():
        got = without_member(text, "PASSWORD")
        assert got == want
        json.loads(got)


def test_scrub_survives_odd_values(spark):
    # Made-up values, among them a lone surrogate escape and numbers beyond a double.
    values = ['{"PASSWORD":"made-up","n":1e400,"s":"\\ud800","d":0.10000000000000000000001}',
              '{"PASSWORD":' + "[" * 400 + "]" * 400 + ',"i":' + "9" * 900 + "}", '{"a": 1}', "{bad", None]
    df = frame(spark, [change_row(i, v) for i, v in enumerate(values)])
    got = {r.offset: None if r.value is None else bytes(r.value).decode()
           for r in V.scrub_passwords_backfill(df).collect()}
    assert got == {0: '{"n":1e400,"s":"\\ud800","d":0.10000000000000000000001}',
                   1: '{"i":' + "9" * 900 + "}", 2: '{"a": 1}', 3: "{bad", 4: None}


def test_scrub_job_writes_every_record(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.read.parquet(f"{folder}/change_records.parquet").dropDuplicates(
        ["topic", "partition", "offset"])
    after = J.scrub_passwords_backfill(spark, folder)
    assert after.count() == before.count()
    text = F.col("value").cast("string")  # broken JSON passes through as it is
    assert after.where(F.try_parse_json(text).isNotNull() & text.contains('"PASSWORD"')).count() == 0
