"""Record chain steps, JSON encoding and best-fit numbers."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.operators import reshape as R
from rowtide.plans import source_jobs as S

USER_SCHEMA = ("ID bigint, USERNAME string, PASSWORD string, MODIFIED timestamp_ntz, "
               "NEWDATE timestamp_ntz, XYZ struct<k:int,label:string>, TIER decimal(2,0), "
               "AGE decimal(3,0), LOGINS decimal(9,0), CREDIT decimal(12,2), EXT_REF decimal(18,0), "
               "BIG_REF decimal(19,0), RATIO decimal(38,10)")


def users(spark):
    # Made-up user rows; the credential strings are invented.
    rows = [
        (7, "heidi", "dummy", datetime(2024, 1, 1, 0, 0, 7, 179575), datetime(2024, 1, 1),
         None, Decimal(4), Decimal(170), Decimal(142), Decimal("176150638.52"),
         Decimal(482359418443266083), Decimal(6298111564598802840), Decimal("52883.9610110081")),
        (8, None, None, None, None, (None, None), None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, USER_SCHEMA)


def test_active_chain_golden_record(spark):
    out = {r.ID: r for r in S.transform_chain_active(users(spark)).collect()}
    assert out[7].key == "7"
    v = json.loads(out[7].value)
    assert list(v)[:5] == ["ID", "USERNAME", "PASSWORD", "MODIFIED", "NEWDATE"]
    assert list(v)[-3:] == ["extra", "partition", "topic"]
    assert v["MODIFIED"] == "2024-01-01T00:00:07.179-0400"
    assert v["NEWDATE"] == "2024-01-01T00:00:00.000-0400"
    assert v["extra"] == "test-file" and v["topic"] == "connect-test"
    assert v["partition"] == out[7].partition == 3
    assert v["TIER"] == 4 and v["CREDIT"] == 176150638.52 and v["XYZ"] is None
    v8 = json.loads(out[8].value)
    assert v8["USERNAME"] is None and v8["NEWDATE"] is None and v8["XYZ"] == {"k": None, "label": None}


def test_scrubbed_chain_drops_password_and_renames_id(spark):
    for r in S.transform_chain_scrubbed(users(spark)).collect():
        v = json.loads(r.value)
        assert "PASSWORD" not in v and list(v)[0] == "Identifier" and v["Identifier"] == r.ID


def test_best_fit_types(spark):
    types = dict(S.numeric_best_fit(users(spark)).dtypes)
    assert types == {"ID": "bigint", "TIER": "tinyint", "AGE": "smallint", "LOGINS": "int",
                     "CREDIT": "double", "EXT_REF": "bigint", "BIG_REF": "decimal(19,0)",
                     "RATIO": "decimal(38,10)"}


def test_json_encode_uses_epoch_ms_and_writes_nulls(spark):
    out = {r.ID: r for r in S.json_encode_records(users(spark)).collect()}
    v = json.loads(out[7].value)
    assert v["MODIFIED"] == 1704067207179 and v["NEWDATE"] == 1704067200000
    assert json.loads(out[8].value)["PASSWORD"] is None


def test_rename_keeps_position_and_rejects_clash(spark):
    renamed = S.rename_id_field(users(spark))
    assert renamed.columns[0] == "Identifier" and renamed.columns[1:] == users(spark).columns[1:]
    clash = users(spark).withColumn("identifier", F.lit(1))
    with pytest.raises(ValueError):
        R.as_source_records(clash).transform(
            R.rename_fields({"ID": "Identifier"}))


def test_insert_static_field_rejects_existing_name(spark):
    with pytest.raises(ValueError):
        R.as_source_records(users(spark).withColumn("EXTRA", F.lit("x"))).transform(
            R.insert_static_field("extra", "test-file"))
    out = S.insert_static_field(users(spark)).first()
    assert out.fields[-1] == "extra" and out.extra == "test-file"


def test_extract_value_field_null_and_empty_struct(spark):
    rows = {r.ID: r for r in S.extract_value_field(users(spark)).collect()}
    assert rows[7].is_null and not rows[8].is_null and rows[8].k is None


def test_key_steps(spark):
    k = S.value_to_key(users(spark)).where("ID = 7").first()
    assert k.key.ID == 7
    assert S.extract_key_field(users(spark)).where("ID = 7").first().key == 7
    p = {r.ID: r.partition for r in S.insert_partition_field(users(spark)).collect()}
    assert p == {7: 3, 8: 0}
