"""The ROC curve, the bands chosen from it, and the parity of scores, against counting by hand."""

import pytest

from cardwatch.operators.evaluation import decision_bands, roc_curve, score_parity

ROWS = [(0.9, 1), (0.9, 0), (0.8, 1), (0.7, 0), (0.7, 0), (0.7, 1), (0.2, None), *[(0.1, 0)] * 17, (None, 1), (None, 0)]


def curve_of(spark, rows):
    return roc_curve(spark.createDataFrame(rows, "fraud_score double, is_fraud int"))


def test_roc_curve_counts_ties_once_and_keeps_unscored_rows(spark):
    found = {x.threshold: tuple(x)[1:] for x in curve_of(spark, ROWS).collect()}
    assert found == {
        0.9: (1 / 4, 1 / 21, 2, 1, 1), 0.8: (2 / 4, 1 / 21, 1, 1, 0), 0.7: (3 / 4, 3 / 21, 3, 1, 2),
        0.2: (3 / 4, 3 / 21, 1, 0, 0), 0.1: (3 / 4, 20 / 21, 17, 0, 17), None: (None, None, 2, 1, 1)}


@pytest.mark.parametrize("block,review,expected", [
    (1 / 21, 0.15, {"block": (0.8, 3, 2), "review": (0.2, 4, 1), "approve": (None, 19, 1)}),
    (0.01, 1 / 21, {"block": (None, 0, 0), "review": (0.8, 3, 2), "approve": (None, 23, 2)}),
])
def test_bands_keep_false_positives_within_their_limits(spark, block, review, expected):
    assert {x.band: tuple(x)[1:] for x in decision_bands(curve_of(spark, ROWS), block, review).collect()} == expected


def test_bands_without_legitimate_or_any_rows(spark):
    for rows, approved in (([(0.5, 1), (0.6, 1)], 2), ([], 0)):
        found = {x.band: tuple(x)[1:] for x in decision_bands(curve_of(spark, rows)).collect()}
        assert found == {"block": (None, 0, 0), "review": (None, 0, 0), "approve": (None, approved, approved)}


def test_score_parity_reports_rows_without_a_partner(spark):
    a = spark.createDataFrame([("x", 0, 0.5), ("y", 1, 0.25), ("only a", 1, 0.5), (None, 0, 0.5)], "transaction_id string, is_fraud int, score double")
    b = spark.createDataFrame([("x", 0.5), ("y", 0.5), ("only b", 0.5), (None, 0.5)], "transaction_id string, score double")
    summary, *worst = score_parity(a, b).collect()
    assert (summary.max_gap, summary.over_tolerance, summary.ids_distinct, summary.both_classes, summary.scores_valid) == (0.25, 3, True, True, False)
    assert worst[0].transaction_id == "y" and {x.transaction_id for x in worst if x.gap is None} == {"only a", "only b"}
    assert score_parity(a.limit(2), b.limit(2)).first().scores_valid
