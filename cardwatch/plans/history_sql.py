"""Reference SQL (DuckDB dialect) for the history queries.

Each constant states, over the source tables registered as views under
their own names, what the matching query in ``history`` returns. The
tests run both and compare. Parsing rules are spelled with the same
patterns as ``cardwatch.functions.parsing`` so both engines accept the
same text.
"""

from cardwatch import schemas


def decimal_text(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"OR regexp_full_match({x}, '(?i)[+-]?(nan|inf|infinity)') THEN TRY_CAST({x} AS DOUBLE) END")


def integer_text(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def event_time_text(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")


def date_text(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def rounded(x: str, places: int) -> str:
    """Half away from zero on the decimal form, as Spark rounds doubles."""
    return (f"(CASE WHEN isfinite({x}) THEN CAST(round(CAST({x} AS DECIMAL(38,10)), {places}) AS DOUBLE) "
            f"ELSE {x} END)")


def ratio(part: str, whole: str, places: int, scale: int = 1) -> str:
    """Exact half-away-from-zero rounding of scale * part / whole (integers)."""
    unit = 10 ** places
    return (f"(CASE WHEN ({whole}) > 0 THEN sign({part}) * ((abs(CAST(({part}) AS HUGEINT)) * {2 * scale * unit} + ({whole})) "
            f"// (2 * ({whole}))) / {float(unit)} END)")


def pct(part: str, whole: str, places: int) -> str:
    return ratio(part, whole, places, scale=100)


def money_sum(x: str) -> str:
    return (f"(CASE WHEN isfinite(sum({x})) THEN CAST(round(sum(TRY_CAST({x} AS DECIMAL(38,10))), 2) AS DOUBLE) "
            f"ELSE sum({x}) END)")


def money_avg(x: str) -> str:
    return f"(CASE WHEN isfinite(avg({x})) THEN {rounded(f'avg(TRY_CAST({x} AS DECIMAL(38,10)))', 2)} ELSE avg({x}) END)"


def in_range(x: str, bound: float) -> str:
    return f"coalesce({x} BETWEEN -{bound} AND {bound} AND NOT isnan({x}), false)"


RAW_LIST = ", ".join(schemas.RAW_COLUMNS)

BRONZE_CTE = (
    f"bronze AS (SELECT {RAW_LIST}, ingested_at AT TIME ZONE 'UTC' AS ingestion_timestamp, "
    f"source_file FROM txn_raw)"
)

CANONICAL_SELECT = f"""
    trans_num AS transaction_id,
    cc_num AS card_id,
    {event_time_text('trans_date_trans_time')} AS transaction_ts,
    {decimal_text('amt')} AS amount,
    category,
    regexp_replace(merchant, '^fraud_', '') AS merchant_name,
    {date_text('dob')} AS customer_dob,
    {decimal_text('lat')} AS customer_lat,
    {decimal_text('long')} AS customer_long,
    state AS customer_state,
    {integer_text('city_pop')} AS city_pop,
    {decimal_text('merch_lat')} AS merchant_lat,
    {decimal_text('merch_long')} AS merchant_long"""

TYPED_CTE = f"""typed AS (SELECT {CANONICAL_SELECT},
    {integer_text('is_fraud')} AS is_fraud,
    ingestion_timestamp, source_file FROM bronze)"""

VALID_CTE = f"""valid AS (SELECT * FROM typed WHERE transaction_ts IS NOT NULL
    AND coalesce(amount > 0 AND NOT isnan(amount), false)
    AND coalesce(customer_dob < CAST(transaction_ts AS DATE), false)
    AND {in_range('customer_lat', 90.0)} AND {in_range('merchant_lat', 90.0)}
    AND {in_range('customer_long', 180.0)} AND {in_range('merchant_long', 180.0)}
    AND coalesce(is_fraud IN (0, 1), false))"""

_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in schemas.SILVER_COLUMNS
                 if c not in ("transaction_id", "ingestion_timestamp", "source_file"))

SILVER_CTE = f"""silver AS (SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY ingestion_timestamp ASC NULLS FIRST,
    source_file ASC NULLS FIRST, {_TIE}) = 1)"""

ML_INPUT_CTE = """ml_input AS (SELECT transaction_id, transaction_ts, customer_dob, customer_lat,
    customer_long, merchant_lat, merchant_long, amount, category, city_pop, is_fraud,
    strftime(transaction_ts, '%Y-%m-%d %H:%M:%S') AS split_key FROM silver)"""

HISTORY_WITH = f"WITH {BRONZE_CTE},\n{TYPED_CTE},\n{VALID_CTE},\n{SILVER_CTE},\n{ML_INPUT_CTE}"

BRONZE_ROWS_SQL = f"WITH {BRONZE_CTE} SELECT * FROM bronze"
CANONICALIZE_SQL = f"WITH {BRONZE_CTE},\n{TYPED_CTE} SELECT * FROM typed"
FILTER_VALID_SQL = f"WITH {BRONZE_CTE},\n{TYPED_CTE},\n{VALID_CTE} SELECT * FROM valid"
SILVER_SQL = f"{HISTORY_WITH} SELECT * FROM silver"
ML_INPUT_SQL = f"{HISTORY_WITH} SELECT * FROM ml_input"

CUBE_CTE = f"""cube AS (SELECT category, CAST(hour(transaction_ts) AS BIGINT) AS hour, customer_state,
    CAST(count(*) AS BIGINT) AS transactions,
    CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS frauds,
    {money_sum('amount')} AS total_amount,
    {money_sum('CASE WHEN is_fraud = 1 THEN amount ELSE 0.0 END')} AS fraud_amount,
    {money_avg('amount')} AS avg_ticket,
    {money_avg('CASE WHEN is_fraud = 1 THEN amount END')} AS avg_ticket_fraud
  FROM silver GROUP BY 1, 2, 3)"""

FRAUD_CUBE_SQL = f"""{HISTORY_WITH},
{CUBE_CTE}
SELECT category, hour, customer_state, transactions, frauds,
  {pct('frauds', 'transactions', 4)} AS fraud_rate_pct,
  total_amount, fraud_amount, avg_ticket, avg_ticket_fraud
FROM cube"""

NIGHT_VS_DAY_SQL = f"""{HISTORY_WITH},
{CUBE_CTE},
periods AS (SELECT CASE WHEN hour >= 22 OR hour <= 3 THEN 'night (22h-3h)' ELSE 'rest of day' END AS period,
  CAST(sum(transactions) AS BIGINT) AS transactions, CAST(sum(frauds) AS BIGINT) AS frauds
  FROM cube GROUP BY 1)
SELECT period, transactions, frauds, {pct('frauds', 'transactions', 4)} AS fraud_rate_pct
FROM periods ORDER BY fraud_rate_pct DESC NULLS LAST, period"""

AMOUNT_BANDS_SQL = f"""{HISTORY_WITH},
b AS (SELECT CASE WHEN amount < 50 THEN 'a. up to 50' WHEN amount < 200 THEN 'b. 50 to 200'
    WHEN amount < 500 THEN 'c. 200 to 500' WHEN amount < 1000 THEN 'd. 500 to 1000'
    ELSE 'e. over 1000' END AS band,
  CAST(count(*) AS BIGINT) AS transactions, CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS frauds
  FROM silver GROUP BY 1)
SELECT band, transactions, frauds, {pct('frauds', 'transactions', 4)} AS fraud_rate_pct FROM b ORDER BY band"""

CLASS_PROFILE_SQL = f"""{HISTORY_WITH},
p AS (SELECT is_fraud, CAST(count(*) AS BIGINT) AS transactions, {money_avg('amount')} AS avg_amount,
  sum(city_pop) AS c, count(city_pop) AS nc, sum(hour(transaction_ts)) AS h FROM silver GROUP BY 1)
SELECT is_fraud, transactions, avg_amount, {ratio('c', 'nc', 0)} AS avg_city_pop,
  {ratio('h', 'transactions', 2)} AS avg_hour FROM p ORDER BY is_fraud"""

LINEAGE_SUMMARY_SQL = f"""WITH {BRONZE_CTE},
loaded AS (SELECT source_file, CAST(count(*) AS BIGINT) AS loaded_rows,
  min(ingestion_timestamp) AS first_loaded_at FROM bronze GROUP BY 1)
SELECT coalesce(m.source_file, l.source_file) AS source_file, m.role,
  CAST(m.expected_rows AS BIGINT) AS expected_rows,
  CAST(coalesce(l.loaded_rows, 0) AS BIGINT) AS loaded_rows, l.first_loaded_at,
  coalesce(coalesce(l.loaded_rows, 0) = m.expected_rows, false) AS matches
FROM load_manifest m FULL OUTER JOIN loaded l ON m.source_file = l.source_file"""

CLOCK_SKEW_SQL = f"""WITH {BRONZE_CTE},
g AS (SELECT (epoch_us({event_time_text('trans_date_trans_time')}) - {integer_text('unix_time')} * 1000000)
  / 86400000000.0 AS gap_days FROM bronze),
k AS (SELECT * FROM g WHERE gap_days IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS rows, {rounded('min(gap_days)', 6)} AS min_gap_days,
  {rounded('max(gap_days)', 6)} AS max_gap_days,
  CAST(count(DISTINCT {rounded('gap_days', 6)}) AS BIGINT) AS distinct_gaps,
  {rounded('avg(gap_days) / 365.25', 6)} AS mean_gap_years FROM k"""

SILVER_PROFILE_SQL = f"""{HISTORY_WITH},
p AS (SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS frauds,
  CAST(count(*) - count(DISTINCT transaction_id) AS BIGINT) AS duplicate_ids,
  CAST(count(*) FILTER (WHERE starts_with(merchant_name, 'fraud_')) AS BIGINT) AS leftover_prefixes,
  min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts FROM silver)
SELECT rows, frauds, {pct('frauds', 'rows', 3)} AS fraud_pct, duplicate_ids, leftover_prefixes, first_ts, last_ts FROM p"""

QUALITY_GATE_SQL = f"""{HISTORY_WITH},
m AS (SELECT CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) - count(DISTINCT transaction_id) AS BIGINT) AS dup,
  CAST(count(*) FILTER (WHERE starts_with(merchant_name, 'fraud_')) AS BIGINT) AS pre,
  CAST(count(*) FILTER (WHERE transaction_ts >= TIMESTAMP '2025-04-01 00:00:00') AS BIGINT) AS leak FROM silver)
SELECT rule, measured, passed FROM (
  SELECT 1 AS pos, 'enough_rows' AS rule, n AS measured, n >= 1 AS passed FROM m
  UNION ALL SELECT 2, 'unique_ids', dup, dup = 0 FROM m
  UNION ALL SELECT 3, 'no_prefix', pre, pre = 0 FROM m
  UNION ALL SELECT 4, 'no_holdout_leak', leak, leak = 0 FROM m
  UNION ALL SELECT 5, 'contract_columns', CAST(0 AS BIGINT), true
  UNION ALL SELECT 6, 'no_unix_columns', CAST(0 AS BIGINT), true) ORDER BY pos"""

ML_INPUT_PROFILE_SQL = f"""{HISTORY_WITH},
p AS (SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS frauds,
  min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts,
  CAST(count(*) FILTER (WHERE amount <= 0) AS BIGINT) AS non_positive_amounts FROM ml_input)
SELECT rows, frauds, {pct('frauds', 'rows', 3)} AS fraud_pct, first_ts, last_ts, non_positive_amounts FROM p"""

AGE_SQL = """CAST(year(CAST(transaction_ts AS DATE)) - year(customer_dob)
    - CASE WHEN month(CAST(transaction_ts AS DATE)) * 100 + day(CAST(transaction_ts AS DATE))
                < month(customer_dob) * 100 + day(customer_dob) THEN 1 ELSE 0 END AS BIGINT)"""

AGE_FROM_TEXT_SQL = """CAST(CAST(substr(strftime(transaction_ts, '%Y-%m-%d'), 1, 4) AS INT)
    - CAST(substr(strftime(customer_dob, '%Y-%m-%d'), 1, 4) AS INT)
    - CASE WHEN CAST(substr(strftime(transaction_ts, '%Y-%m-%d'), 6, 2) AS INT) * 100
                + CAST(substr(strftime(transaction_ts, '%Y-%m-%d'), 9, 2) AS INT)
              < CAST(substr(strftime(customer_dob, '%Y-%m-%d'), 6, 2) AS INT) * 100
                + CAST(substr(strftime(customer_dob, '%Y-%m-%d'), 9, 2) AS INT) THEN 1 ELSE 0 END AS BIGINT)"""

AGE_FORMULA_CHECK_SQL = f"""{HISTORY_WITH}
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE ({AGE_SQL}) IS DISTINCT FROM ({AGE_FROM_TEXT_SQL})) AS BIGINT) AS differing
FROM silver"""

ORDER_AUDIT_SQL = """WITH l AS (SELECT CAST(row_id AS DECIMAL(38,0)) AS rid, trans_date_trans_time AS t FROM holdout_raw),
p AS (SELECT rid, t, lag(t) OVER (ORDER BY rid) AS prev_t FROM l)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE t < prev_t) AS BIGINT) AS out_of_order,
  arg_min(t, rid) AS first_time, arg_max(t, rid) AS last_time FROM p"""

LAYER_COUNTS_SQL = f"""{HISTORY_WITH},
{CUBE_CTE}
SELECT layer, rows FROM (
  SELECT 1 AS pos, 'bronze' AS layer, CAST(count(*) AS BIGINT) AS rows FROM bronze
  UNION ALL SELECT 2, 'silver', CAST(count(*) AS BIGINT) FROM silver
  UNION ALL SELECT 3, 'ml_input', CAST(count(*) AS BIGINT) FROM ml_input
  UNION ALL SELECT 4, 'fraud_cube', CAST(count(*) AS BIGINT) FROM cube) ORDER BY pos"""

TIME_FEATURES_SQL = f"""{HISTORY_WITH}
SELECT transaction_id, CAST(hour(transaction_ts) AS BIGINT) AS hour,
  CAST(dayofweek(transaction_ts) + 1 AS BIGINT) AS day_of_week,
  hour(transaction_ts) >= 22 OR hour(transaction_ts) <= 3 AS is_night FROM silver"""

AGE_YEARS_SQL = f"{HISTORY_WITH}\nSELECT transaction_id, {AGE_SQL} AS age FROM silver"

HAVERSINE_SQL = """(2 * 6371.0 * atan2(sqrt(least(greatest(
    pow(sin((radians(merchant_lat) - radians(customer_lat)) / 2), 2)
    + cos(radians(customer_lat)) * cos(radians(merchant_lat))
      * pow(sin((radians(merchant_long) - radians(customer_long)) / 2), 2), 0.0), 1.0)),
  sqrt(1 - least(greatest(
    pow(sin((radians(merchant_lat) - radians(customer_lat)) / 2), 2)
    + cos(radians(customer_lat)) * cos(radians(merchant_lat))
      * pow(sin((radians(merchant_long) - radians(customer_long)) / 2), 2), 0.0), 1.0))))"""

HAVERSINE_KM_SQL = f"{HISTORY_WITH}\nSELECT transaction_id, {HAVERSINE_SQL} AS distance_km FROM silver"

FEATURES_SELECT = f"""transaction_id, amount,
  CASE WHEN amount > 0 THEN ln(amount) END AS log_amount, category,
  CAST(hour(transaction_ts) AS BIGINT) AS hour,
  CAST(dayofweek(transaction_ts) + 1 AS BIGINT) AS day_of_week,
  hour(transaction_ts) >= 22 OR hour(transaction_ts) <= 3 AS is_night,
  {AGE_SQL} AS age, {HAVERSINE_SQL} AS distance_km, city_pop"""

FEATURES_SQL = f"{HISTORY_WITH}\nSELECT {FEATURES_SELECT} FROM ml_input"
