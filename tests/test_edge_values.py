"""Legal but unusual values: huge amounts, odd clocks, file names and repeated JSON keys."""

import os
import tempfile

from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions.arith import money_avg, money_sum
from cardwatch.operators.events import is_json_object
from cardwatch.operators.evaluation import evaluate
from cardwatch.operators.layers import bronze_rows, canonicalize, filter_valid
from cardwatch.operators.quality import clock_skew
from cardwatch.operators.reports import class_profile
from cardwatch.plans import modeling
from cardwatch.plans.modeling import compare_scores
from cardwatch.session import configure
from cardwatch.sources.csv import read_raw_csv


def test_huge_amounts_stay_in_sums_and_means(spark):
    amounts = spark.createDataFrame([(1e30,), (1.0,)], "amount double")
    assert amounts.select(money_sum("amount"), money_avg("amount")).first() == (1e30, 5e29)
    cents = spark.createDataFrame([(175.95,), (0.005,)], "amount double")
    assert cents.select(money_sum("amount")).first()[0] == 175.96


def test_class_profile_rounds_means_half_away_from_zero(spark):
    configure(spark)
    rows = spark.sql("""SELECT * FROM VALUES (0L, 1.0D, 2L, TIMESTAMP '2024-01-01 01:00:00'), (0L, 2.01D, 3L, TIMESTAMP '2024-01-01 02:00:00'),
                        (0L, 2.99D, NULL, TIMESTAMP '2024-01-01 02:30:00'), (1L, 5.0D, NULL, TIMESTAMP '2024-01-01 23:59:59')
                        AS rows(is_fraud, amount, city_pop, transaction_ts)""")
    assert [tuple(x) for x in class_profile(rows).collect()] == [(0, 3, 2.0, 3.0, 1.67), (1, 1, 5.0, None, 23.0)]


def test_clock_skew_accepts_any_integer_epoch(spark):
    rows = spark.createDataFrame([("2024-01-02 00:00:00", "1704067200"), ("2024-01-02 00:00:00", "1704067200000000")],
                                 "trans_date_trans_time string, unix_time string")
    found = clock_skew(rows).first()
    assert found["rows"] == 2 and found["max_gap_days"] == 1.0


def test_validity_rule_does_not_parse_the_text_again(spark):
    configure(spark)
    line = {"trans_num": "a", "trans_date_trans_time": "2024-01-01 10:00:00", "amt": "5.0", "dob": "1980-01-01", "lat": "1", "long": "1",
            "merch_lat": "1", "merch_long": "1", "city_pop": "10", "is_fraud": "0", "ingested_at": "2024-02-01 00:00:00", "source_file": "x"}
    lines = [line, line | {"trans_num": "b", "lat": "91"}, line | {"trans_num": "c", "amt": "nan"}]
    columns = [*schemas.RAW_COLUMNS, "source_file", "ingested_at"]
    raw = spark.createDataFrame([tuple(x.get(c) for c in columns) for x in lines], ", ".join(f"`{c}` string" for c in columns)).localCheckpoint()
    typed = canonicalize(bronze_rows(raw))
    valid = filter_valid(typed)
    patterns, with_rule = (x._jdf.queryExecution().executedPlan().toString().count("RLIKE") for x in (typed, valid))
    assert 0 < patterns == with_rule
    assert valid.schema == typed.schema and [x.transaction_id for x in valid.collect()] == ["a"]


def test_file_names_are_not_url_encoded(spark):
    folder = tempfile.mkdtemp(prefix="cardwatch-case-")
    with open(os.path.join(folder, "batch 1+2.csv"), "w") as file:
        file.write(",".join(["h"] * 23) + "\n" + ",".join(["1"] * 23) + "\n")
    assert read_raw_csv(spark, folder).first()["file_name"] == "batch 1+2.csv"


def test_object_with_a_repeated_key_is_an_object(spark):
    configure(spark)
    text = spark.createDataFrame([('{"a":"1","a":"2"}',), ("[1]",)], "text string")
    assert [x[0] for x in text.select(is_json_object(F.col("text"))).collect()] == [True, False]


class _Constant:
    """Stands in for a fitted model that gives every row one probability."""

    def __init__(self, p):
        self.p = p

    def transform(self, rows):
        from pyspark.ml.functions import array_to_vector
        return rows.withColumn("probability", array_to_vector(F.array(F.lit(1 - self.p), F.lit(self.p))))


def test_a_differing_newest_model_shows_in_every_row(spark):
    rows = spark.createDataFrame([("a",), (None,)], "transaction_id string")
    same = compare_scores(rows, _Constant(0.3), _Constant(0.3), _Constant(0.3)).collect()
    other = compare_scores(rows, _Constant(0.3), _Constant(0.3), _Constant(0.4)).collect()
    assert [x["score_after"] for x in same] == [0.3, 0.3] and [x["score_after"] for x in other] == [None, None]


def test_metrics_pass_over_the_scored_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def score(x):
        read.add(1)
        return x / 10

    rows = spark.range(10).select(F.udf(score, "double")("id").alias("fraud_score"), (F.col("id") % 2).alias("is_fraud"))
    assert tuple(evaluate(rows).first()) == (0.6,) * 5 and read.value == 10


def test_the_split_is_taken_from_stored_model_input(spark, data_dir):
    files = modeling.split_of(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    assert files and not any("txn_raw" in x for x in files)


def test_the_risk_report_cleans_the_history_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(modeling, "trained_model", lambda *_: (_Constant(0.3), "v1", None))
    report = modeling.predict_report(spark, os.path.join(data_dir, "sf0.001"))
    assert report.count() == 20 and not any("txn_raw" in x for x in report.inputFiles())
