"""Reference SQL (DuckDB dialect) for features, splits, samples and requests."""

from cardwatch import schemas
from cardwatch.plans.history_sql import FEATURES_SELECT, HISTORY_WITH, date_text
from cardwatch.plans.live_sql import iso_instant

FEATURES_SQL = f"{HISTORY_WITH}\nSELECT {FEATURES_SELECT} FROM ml_input"

SPLIT_CTE = """positioned AS (SELECT *, row_number() OVER (ORDER BY transaction_ts ASC NULLS FIRST,
    transaction_id ASC NULLS FIRST) - 1 AS pos, count(*) OVER () AS n FROM ml_input),
split AS (SELECT * EXCLUDE (pos, n),
    CASE WHEN pos >= n - greatest(floor(n * 0.2), 1) THEN 'eval' ELSE 'train' END AS split FROM positioned)"""

SPLIT_WITH = f"{HISTORY_WITH},\n{SPLIT_CTE}"

SEQUENTIAL_SPLIT_SQL = f"{SPLIT_WITH}\nSELECT transaction_id, transaction_ts, split FROM split"

CLASS_WEIGHTS_SQL = f"""{SPLIT_WITH},
c AS (SELECT is_fraud, CAST(count(*) AS BIGINT) AS rows FROM split WHERE split = 'train' GROUP BY 1)
SELECT is_fraud, rows, (SELECT sum(rows) FROM c) / (2.0 * rows) AS weight FROM c ORDER BY is_fraud"""

ENCODE_CATEGORIES_SQL = f"""{SPLIT_WITH},
t AS (SELECT category, CASE WHEN hour(transaction_ts) >= 22 OR hour(transaction_ts) <= 3 THEN 'true' ELSE 'false' END AS night
  FROM split WHERE split = 'train'),
v AS (SELECT DISTINCT 'category' AS feature, category AS value FROM t WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'is_night', night FROM t)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS BIGINT) AS index FROM v"""

SAMPLE_CTE = """sample AS (SELECT * FROM split WHERE split = 'eval' QUALIFY row_number() OVER (
    PARTITION BY is_fraud ORDER BY md5(transaction_id) ASC NULLS LAST, transaction_id ASC NULLS LAST) <= 25)"""

BALANCED_SAMPLE_SQL = f"""{SPLIT_WITH},
{SAMPLE_CTE}
SELECT transaction_id, transaction_ts, amount, category, is_fraud FROM sample"""

SELECT_BY_IDS_SQL = f"""{SPLIT_WITH},
{SAMPLE_CTE}
SELECT transaction_id, transaction_ts, amount, category, is_fraud FROM ml_input
WHERE transaction_id IN (SELECT transaction_id FROM sample)"""

_LIST = ", ".join([
    f"CASE WHEN ({iso_instant('transaction_ts')}) IS NULL THEN 'transaction_ts' END",
    f"CASE WHEN ({date_text('customer_dob')}) IS NULL THEN 'customer_dob' END",
    "CASE WHEN NOT coalesce(customer_lat BETWEEN -90 AND 90 AND NOT isnan(customer_lat), false) THEN 'customer_lat' END",
    "CASE WHEN NOT coalesce(customer_long BETWEEN -180 AND 180 AND NOT isnan(customer_long), false) THEN 'customer_long' END",
    "CASE WHEN NOT coalesce(merchant_lat BETWEEN -90 AND 90 AND NOT isnan(merchant_lat), false) THEN 'merchant_lat' END",
    "CASE WHEN NOT coalesce(merchant_long BETWEEN -180 AND 180 AND NOT isnan(merchant_long), false) THEN 'merchant_long' END",
    "CASE WHEN NOT coalesce(amount > 0 AND NOT isnan(amount), false) THEN 'amount' END",
    "CASE WHEN NOT coalesce(category IN (" + ", ".join(f"'{c}'" for c in schemas.CATEGORIES) + "), false) THEN 'category' END",
    "CASE WHEN NOT coalesce(city_pop > 0, false) THEN 'city_pop' END",
])

VALIDATE_REQUESTS_SQL = f"""WITH e AS (SELECT request_id,
    list_filter([{_LIST}], lambda x: x IS NOT NULL) AS errs,
    coalesce(({date_text('customer_dob')}) >= CAST(({iso_instant('transaction_ts')}) AS DATE), false) AS late
  FROM scoring_requests)
SELECT request_id, CASE WHEN len(errs) = 0 AND late THEN ['customer_dob'] ELSE errs END AS errors,
  len(CASE WHEN len(errs) = 0 AND late THEN ['customer_dob'] ELSE errs END) = 0 AS valid FROM e"""
