"""Edge cases of the parsing, time, distance, band and event rules.

Rows here are small and made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions import (
    age_years,
    decide,
    haversine_km,
    is_night,
    parse_date,
    parse_decimal,
    parse_event_time,
    parse_integer,
    strip_merchant_prefix,
)
from cardwatch.functions.arith import money_avg, percent
from cardwatch.operators import events, reports
from cardwatch.operators.requests import validate_requests


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("12.5", 12.5), ("1e3", 1000.0), ("-12.50", -12.5), (".5", 0.5), ("12d", None), ("0x1p3", None),
    (" 12", None), ("abc", None), (None, None),
])
def test_decimal_text(spark, text, expected):
    assert _one(spark, parse_decimal(F.col("v")), text) == expected


def test_non_finite_text(spark):
    import math
    assert math.isnan(_one(spark, parse_decimal(F.col("v")), "nan"))
    assert _one(spark, parse_decimal(F.col("v")), "inf") == float("inf")


@pytest.mark.parametrize("text,expected", [("333497", 333497), ("1.5", None), ("-3", -3), ("", None)])
def test_integer_text(spark, text, expected):
    assert _one(spark, parse_integer(F.col("v")), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-03-05 07:04:09", dt.datetime(2024, 3, 5, 7, 4, 9)),
    ("2024-3-5 7:04:09", dt.datetime(2024, 3, 5, 7, 4, 9)),
    ("2025-13-45 25:61:00", None), ("2024-02-30 01:00:00", None), ("2020", None),
    ("2024-01-01 07:03:30 ", None),
])
def test_event_time_text(spark, text, expected):
    assert _one(spark, parse_event_time(F.col("v")), text) == expected


@pytest.mark.parametrize("text,expected", [("1984-02-30", None), ("1968-03-19", dt.date(1968, 3, 19))])
def test_date_text(spark, text, expected):
    assert _one(spark, parse_date(F.col("v")), text) == expected


@pytest.mark.parametrize("name,expected", [
    ("fraud_Kirlin and Sons", "Kirlin and Sons"), ("fraud_fraud_X", "fraud_X"), ("X fraud_", "X fraud_"),
])
def test_merchant_prefix(spark, name, expected):
    assert _one(spark, strip_merchant_prefix(F.col("v")), name) == expected


@pytest.mark.parametrize("ts,night", [
    (dt.datetime(2024, 1, 1, 21, 59, 59), False), (dt.datetime(2024, 1, 1, 22, 0, 0), True),
    (dt.datetime(2024, 1, 1, 3, 59, 59), True), (dt.datetime(2024, 1, 1, 4, 0, 0), False),
])
def test_night(spark, ts, night):
    assert _one(spark, is_night(F.col("v")), ts, "v timestamp") is night


@pytest.mark.parametrize("day,age", [(dt.datetime(2021, 2, 28, 12), 20), (dt.datetime(2021, 3, 1, 0), 21)])
def test_leap_day_birthday(spark, day, age):
    df = spark.createDataFrame([(day, dt.date(2000, 2, 29))], "ts timestamp, dob date")
    assert df.select(age_years("ts", "dob")).first()[0] == age


def test_haversine_same_point_and_antipodes(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (90.0, 0.0, -90.0, 0.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert abs(got[1] - 20015.09) < 0.01 and abs(got[2] - 20015.09) < 0.01


def test_bands_boundaries(spark):
    df = spark.createDataFrame([(49.99,), (50.0,), (1000.0,), (float("inf"),)], "amount double")
    assert [r[0] for r in df.select(reports.amount_band()).collect()] == [
        "a. up to 50", "b. 50 to 200", "e. over 1000", "e. over 1000"]


def test_decision_at_threshold(spark):
    assert _one(spark, decide(F.col("v")), 0.30, "v double") == "FRAUD"
    assert _one(spark, decide(F.col("v")), 0.2999, "v double") == "LEGIT"


def test_exact_rounding(spark):
    df = spark.createDataFrame([(175.95,), (175.96,)], "amount double")
    assert df.agg(money_avg("amount")).first()[0] == 175.96
    assert spark.range(1).select(percent(F.lit(1), F.lit(8), 1)).first()[0] == 12.5


def test_cube_group_without_fraud(spark):
    rows = [("a", dt.datetime(2024, 1, 1, 5), "S1", 10.0, 0)]
    df = spark.createDataFrame(rows, "category string, transaction_ts timestamp, customer_state string, "
                                     "amount double, is_fraud bigint")
    r = reports.fraud_cube(df).first()
    assert r["fraud_amount"] == 0.0 and r["avg_ticket_fraud"] is None


def _payload(**fields):
    import json
    base = {"trans_num": "t1", "trans_date_trans_time": "2025-04-01 12:00:00", "cc_num": "4000",
            "merchant": "fraud_M", "category": "home", "amt": "10.00", "lat": "40.0", "long": "-70.0",
            "state": "NY", "city_pop": "100", "dob": "1980-01-01", "merch_lat": "40.1", "merch_long": "-70.1",
            "published_at": "2026-10-01T00:00:00.000+00:00"}
    for k, v in fields.items():
        if v is ...:
            base.pop(k)
        else:
            base[k] = v
    return json.dumps(base).encode()


# Payloads below are invented events, several deliberately corrupted.
CASES = [
    (_payload(), None),
    (b"[1]", "json_invalido"), (b"null", "json_invalido"), (b"{'a': '1'}", "json_invalido"),
    (_payload() + b" trailing", "json_invalido"), (_payload()[:60], "json_invalido"),
    (_payload()[:40] + b"\xff" + _payload()[40:], "json_invalido"),
    (b"{}", "campo_ausente:" + ",".join(schemas.REQUIRED_EVENT_FIELDS)),
    (_payload(amt="", dob=...), "campo_ausente:amt,dob"),
    (_payload(Amt="1", amt=...), "campo_ausente:amt"),
    (_payload(dob="1990-02-30", amt="abc"), "tipo_invalido:dob"),
    (_payload(amt="-1", lat="123"), "valor_nao_positivo"),
    (_payload(amt="nan"), "tipo_invalido:amt"), (_payload(amt="inf"), "tipo_invalido:amt"),
    (_payload(amt="12d"), "tipo_invalido:amt"), (_payload(city_pop="1.5"), "tipo_invalido:city_pop"),
    (_payload(lat="90", long="-180", merch_lat="-90", merch_long="180"), None),
    (_payload(dob="2025-04-01"), "nascimento_apos_transacao"),
    (_payload(merch_long="-181.25"), "fora_do_intervalo:merchant_long"),
    (_payload(trans_date_trans_time="2025-4-1 7:04:09"), None),
    (_payload(amt=12.5), None),
    (_payload(published_at="yesterday"), None),
    (_payload(extra="x"), None),
]


def _deliveries(spark, payloads):
    rows = [(f"m{i}", dt.datetime(2026, 10, 1, 0, 0, i), dt.datetime(2026, 10, 1, 0, 1, i),
             [("transaction_id", f"attr{i}")], bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.BUS_SCHEMA)


def test_event_reasons(spark):
    df = _deliveries(spark, [p for p, _ in CASES])
    got = {r["message_id"]: r["reason"] for r in events.classify_events(df).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[f"m{i}"] == expected, (i, CASES[i][0][:80])


def test_event_fields(spark):
    df = _deliveries(spark, [_payload(published_at="yesterday", merchant="fraud_fraud_X", amt=12.5)])
    r = events.parse_events(df).first()
    assert r["published_at"] is None and r["merchant_name"] == "fraud_X" and r["amount"] == 12.5


def test_dead_letter_payload_and_id(spark):
    long_payload = _payload(amt="-1", street="x" * 20000)
    df = _deliveries(spark, [long_payload, _payload()[:60], b"\xff{"])
    rows = {r["message_id"]: r for r in events.dead_letters(events.classify(df)).collect()}
    assert len(rows["m0"]["raw_payload"]) == 10000 and rows["m0"]["transaction_id"] == "t1"
    assert rows["m1"]["transaction_id"] == "attr1"
    assert rows["m2"]["raw_payload"] == "�{"


def test_route_every_event_once(spark):
    df = _deliveries(spark, [p for p, _ in CASES])
    routed = events.route_events(events.classify(df))
    assert routed.count() == len(CASES)
    assert routed.where("output = 'valid'").count() == sum(1 for _, e in CASES if e is None)


def test_requests_report_every_bad_field(spark):
    rows = [(1, None, None, "2025-05-28T19:50:54Z", "1979-02-08", -5.0, "crypto", 40.0, -70.0, 40.0, -70.0, 10),
            (2, None, None, "2025-05-28 19:50:54", "1979-02-08", 0.0, "home", 40.0, -70.0, 40.0, -70.0, 10),
            (3, None, None, "2025-05-28T19:50:54-03:00", "2025-05-28", 5.0, "home", 40.0, -70.0, 40.0, -70.0, 10),
            (4, None, None, "yesterday", "1979-02-08", 5.0, " travel", 91.0, -70.0, 40.0, -70.0, 0),
            (5, None, "x", "2025-04-22T12:20:27.695+00:00", "1979-02-08", 5.0, "travel", 40.0, -70.0, 40.0, -70.0, 1)]
    df = spark.createDataFrame(rows, schemas.REQUEST_SCHEMA)
    got = {r["request_id"]: r["errors"] for r in validate_requests(df).collect()}
    assert got[1] == ["amount", "category"]
    assert got[2] == ["amount"]
    assert got[3] == ["customer_dob"]
    assert got[4] == ["transaction_ts", "customer_lat", "category", "city_pop"]
    assert got[5] == []
