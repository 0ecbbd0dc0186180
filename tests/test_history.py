"""History layers, reports and quality checks against reference SQL."""

import os

import pytest

from cardwatch.plans import history, history_sql
from tests.compare import check

CASES = [
    (history.bronze_table, history_sql.BRONZE_ROWS_SQL, False),
    (history.canonical_rows, history_sql.CANONICALIZE_SQL, False),
    (history.valid_rows, history_sql.FILTER_VALID_SQL, False),
    (history.first_ingested, history_sql.SILVER_SQL, False),
    (history.model_input, history_sql.ML_INPUT_SQL, False),
    (history.cube, history_sql.FRAUD_CUBE_SQL, False),
    (history.night_and_day, history_sql.NIGHT_VS_DAY_SQL, True),
    (history.bands, history_sql.AMOUNT_BANDS_SQL, True),
    (history.profile_by_class, history_sql.CLASS_PROFILE_SQL, True),
    (history.lineage, history_sql.LINEAGE_SUMMARY_SQL, False),
    (history.skew_of_clocks, history_sql.CLOCK_SKEW_SQL, False),
    (history.profile_of_silver, history_sql.SILVER_PROFILE_SQL, False),
    (history.gate_of_silver, history_sql.QUALITY_GATE_SQL, True),
    (history.profile_of_ml_input, history_sql.ML_INPUT_PROFILE_SQL, False),
    (history.age_check, history_sql.AGE_FORMULA_CHECK_SQL, False),
    (history.holdout_order, history_sql.ORDER_AUDIT_SQL, False),
    (history.counts_per_layer, history_sql.LAYER_COUNTS_SQL, True),
    (history.time_feature_rows, history_sql.TIME_FEATURES_SQL, False),
    (history.age_rows, history_sql.AGE_YEARS_SQL, False),
    (history.distance_rows, history_sql.HAVERSINE_KM_SQL, False),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_query_matches_sql(spark, data_dir, scale, query, sql, ordered):
    folder = os.path.join(data_dir, scale)
    check(query(spark, folder), folder, sql, ordered=ordered)
