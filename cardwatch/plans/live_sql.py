"""Reference SQL (DuckDB dialect) for the bus and stream queries.

Stated over the source tables registered under their own names. The
redelivery rule is written with the previous delivery of the same key,
which equals the kept-delivery rule whenever repeats come either within
the horizon of the first delivery or well beyond it. Payloads that are
not UTF-8 are decoded with U+FFFD for the bytes FF and FE, the only
invalid bytes the reference SQL knows how to replace.
"""

from cardwatch import schemas
from cardwatch.plans.history_sql import (
    HISTORY_WITH,
    date_text,
    decimal_text,
    event_time_text,
    in_range,
    integer_text,
    ratio,
)

ISO_INSTANT = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}"
    "(:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?') "
    "THEN TRY_CAST({x} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
)


def iso_instant(x: str) -> str:
    return ISO_INSTANT.format(x=x)


DELIVERIES_CTE = """deliveries AS (SELECT message_id,
    publish_time AT TIME ZONE 'UTC' AS publish_time,
    delivered_at AT TIME ZONE 'UTC' AS delivered_at,
    attributes, payload,
    list_filter(attributes, lambda a: a.key = 'transaction_id')[1].value AS attr_transaction_id,
    list_filter(attributes, lambda a: a.key = 'source')[1].value AS attr_source
  FROM bus_messages)"""

KEPT_CTE = """kept AS (SELECT * FROM deliveries QUALIFY coalesce(
    delivered_at - lag(delivered_at) OVER (PARTITION BY coalesce(attr_transaction_id, message_id)
      ORDER BY delivered_at, message_id, publish_time) >= INTERVAL 10 MINUTE, true))"""

_FIELDS = schemas.REQUIRED_EVENT_FIELDS + ["published_at"]

PARSED_CTE = """ev_texts AS (SELECT *, try(decode(payload)) AS payload_text FROM kept),
ev_objs AS (SELECT *, coalesce(json_valid(payload_text) AND try(json_type(payload_text)) = 'OBJECT', false) AS is_object
  FROM ev_texts),
ev_fields AS (SELECT *, """ + ",\n    ".join(
    f"nullif(CASE WHEN is_object THEN try(json_extract_string(payload_text, '$.{f}')) END, '') AS f_{f}"
    for f in _FIELDS) + """ FROM ev_objs),
ev_typed AS (SELECT *,
    f_trans_num AS transaction_id, f_cc_num AS card_id,
    """ + event_time_text("f_trans_date_trans_time") + """ AS transaction_ts,
    """ + decimal_text("f_amt") + """ AS amount,
    f_category AS category,
    regexp_replace(f_merchant, '^fraud_', '') AS merchant_name,
    """ + date_text("f_dob") + """ AS customer_dob,
    """ + decimal_text("f_lat") + """ AS customer_lat,
    """ + decimal_text("f_long") + """ AS customer_long,
    f_state AS customer_state,
    """ + integer_text("f_city_pop") + """ AS city_pop,
    """ + decimal_text("f_merch_lat") + """ AS merchant_lat,
    """ + decimal_text("f_merch_long") + """ AS merchant_long,
    """ + iso_instant("f_published_at") + """ AS published_at,
    delivered_at AS processed_at
  FROM ev_fields)"""

_MISSING = "concat_ws(',', " + ", ".join(
    f"CASE WHEN f_{f} IS NULL THEN '{f}' END" for f in schemas.REQUIRED_EVENT_FIELDS) + ")"

_TYPED = {
    "trans_date_trans_time": "transaction_ts IS NOT NULL",
    "dob": "customer_dob IS NOT NULL",
    "amt": "coalesce(isfinite(amount), false)",
    "lat": "coalesce(isfinite(customer_lat), false)",
    "long": "coalesce(isfinite(customer_long), false)",
    "city_pop": "city_pop IS NOT NULL",
    "merch_lat": "coalesce(isfinite(merchant_lat), false)",
    "merch_long": "coalesce(isfinite(merchant_long), false)",
}
_BAD_TYPE = "coalesce(" + ", ".join(
    f"CASE WHEN NOT ({_TYPED[f]}) THEN '{f}' END" for f in schemas.TYPED_EVENT_FIELDS) + ")"
_OUT_OF_RANGE = "coalesce(" + ", ".join(
    f"CASE WHEN NOT {in_range(c, b)} THEN '{c}' END"
    for c, b in [("customer_lat", 90.0), ("customer_long", 180.0), ("merchant_lat", 90.0), ("merchant_long", 180.0)]) + ")"

CLASSIFIED_CTE = f"""classified AS (SELECT *, CASE
    WHEN NOT is_object THEN 'json_invalido'
    WHEN {_MISSING} <> '' THEN 'campo_ausente:' || {_MISSING}
    WHEN {_BAD_TYPE} IS NOT NULL THEN 'tipo_invalido:' || {_BAD_TYPE}
    WHEN amount <= 0 THEN 'valor_nao_positivo'
    WHEN customer_dob >= CAST(transaction_ts AS DATE) THEN 'nascimento_apos_transacao'
    WHEN {_OUT_OF_RANGE} IS NOT NULL THEN 'fora_do_intervalo:' || {_OUT_OF_RANGE}
  END AS reason FROM ev_typed)"""

READABLE = ("coalesce(payload_text, decode(unhex(regexp_replace(hex(payload), "
            "'((?:[0-9A-F]{2})*?)(FF|FE)', '\\1EFBFBD', 'g'))))")

DEAD_LETTERS_CTE = f"""dead AS (SELECT processed_at, reason AS error_reason,
    coalesce(CASE WHEN is_object THEN f_trans_num END, attr_transaction_id) AS transaction_id,
    substr({READABLE}, 1, 10000) AS raw_payload, message_id
  FROM classified WHERE reason IS NOT NULL)"""

STREAM_CTE = """stream AS (SELECT """ + ", ".join(schemas.STREAM_COLUMNS) + """ FROM classified
  WHERE reason IS NULL AND transaction_id IS NOT NULL AND transaction_ts IS NOT NULL AND processed_at IS NOT NULL)"""

NOW_CTE = "now_ AS (SELECT max(delivered_at) AT TIME ZONE 'UTC' AS now FROM bus_messages)"

LIVE_WITH = (f"{DELIVERIES_CTE},\n{KEPT_CTE},\n{PARSED_CTE},\n{CLASSIFIED_CTE},\n"
             f"{DEAD_LETTERS_CTE},\n{STREAM_CTE},\n{NOW_CTE}")

FIRST_CTE = """first_arrival AS (SELECT * FROM stream QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY processed_at, message_id) = 1)"""

VIEW_CTE = """unified AS (
  SELECT 'batch' AS origin, """ + ", ".join(schemas.CORE_COLUMNS) + """, is_fraud, ingestion_timestamp AS arrived_at FROM silver
  UNION ALL
  SELECT 'stream', """ + ", ".join(schemas.CORE_COLUMNS) + """, CAST(NULL AS BIGINT), processed_at FROM first_arrival)"""

BOTH_WITH = HISTORY_WITH + ",\n" + LIVE_WITH + ",\n" + FIRST_CTE + ",\n" + VIEW_CTE

READ_MESSAGES_SQL = f"""WITH {DELIVERIES_CTE}
SELECT message_id, publish_time, delivered_at, payload, attr_transaction_id, attr_source FROM deliveries"""

DEDUP_REDELIVERIES_SQL = f"""WITH {DELIVERIES_CTE},
{KEPT_CTE}
SELECT message_id, publish_time, delivered_at, attributes, payload FROM kept"""

PARSE_EVENTS_SQL = f"WITH {LIVE_WITH}\nSELECT " + ", ".join(schemas.CORE_COLUMNS) + \
    ", published_at, processed_at, message_id FROM classified WHERE is_object"

CLASSIFY_EVENTS_SQL = f"WITH {LIVE_WITH}\nSELECT message_id, delivered_at, reason FROM classified"

DEAD_LETTERS_SQL = f"WITH {LIVE_WITH}\nSELECT * FROM dead"

ROUTE_EVENTS_SQL = (f"WITH {LIVE_WITH}\nSELECT message_id, delivered_at, "
                    "CASE WHEN reason IS NULL THEN 'valid' ELSE 'error' END AS output FROM classified")

SINK_REJECTS_SQL = (f"WITH {LIVE_WITH}\nSELECT * FROM dead WHERE false")

MERGE_ERRORS_SQL = DEAD_LETTERS_SQL

EVENT_COUNTERS_SQL = (f"WITH {LIVE_WITH}\nSELECT CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid, "
                      "CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS invalid FROM classified")

STREAM_TABLE_SQL = f"WITH {LIVE_WITH}\nSELECT * FROM stream"

DEAD_LETTER_TABLE_SQL = DEAD_LETTERS_SQL

EXPIRE_DEAD_LETTERS_SQL = (f"WITH {LIVE_WITH}\nSELECT dead.* FROM dead, now_ "
                           "WHERE CAST(processed_at AS DATE) >= CAST(now_.now AS DATE) - INTERVAL 30 DAY")

DEDUP_FIRST_ARRIVAL_SQL = f"WITH {LIVE_WITH},\n{FIRST_CTE}\nSELECT * FROM first_arrival"

UNIFIED_VIEW_SQL = f"{BOTH_WITH}\nSELECT * FROM unified"

TIME_SLICE_SQL = f"""{BOTH_WITH}
SELECT origin, transaction_id, transaction_ts, strftime(transaction_ts, '%d/%m/%Y %H:%M:%S') AS shown_at,
  category, round(amount, 2) AS amount, is_fraud
FROM unified WHERE transaction_ts BETWEEN TIMESTAMP '2025-03-31 23:00:00' AND TIMESTAMP '2025-04-01 01:00:00'
ORDER BY transaction_ts, transaction_id"""

ORIGIN_SUMMARY_SQL = f"""{BOTH_WITH}
SELECT origin, CAST(count(*) AS BIGINT) AS transactions, min(transaction_ts) AS first_transaction,
  max(transaction_ts) AS last_transaction, max(arrived_at) AS last_arrival
FROM unified GROUP BY origin ORDER BY origin"""

DUPLICATE_AUDIT_SQL = f"""{BOTH_WITH}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM stream) AS table_rows,
  (SELECT CAST(count(DISTINCT transaction_id) AS BIGINT) FROM stream) AS distinct_ids,
  (SELECT CAST(count(*) AS BIGINT) FROM unified WHERE origin = 'stream') AS view_rows"""

ERRORS_BY_REASON_SQL = f"""WITH {LIVE_WITH}
SELECT error_reason, CAST(count(*) AS BIGINT) AS errors, min(raw_payload) AS sample_payload,
  max(processed_at) AS latest_at
FROM dead, now_ WHERE CAST(processed_at AS DATE) >= CAST(now_.now AS DATE) - INTERVAL 1 DAY
GROUP BY error_reason ORDER BY errors DESC, error_reason"""

THROUGHPUT_SQL = f"""WITH {LIVE_WITH}
SELECT date_trunc('minute', processed_at) AS minute, CAST(count(*) AS BIGINT) AS events
FROM stream, now_ WHERE processed_at >= now_.now - INTERVAL 30 MINUTE
GROUP BY 1 ORDER BY 1 DESC"""

STREAM_HEALTH_SQL = f"""WITH {LIVE_WITH}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM stream, now_ WHERE processed_at >= now_.now - INTERVAL 5 MINUTE) AS recent_valid,
  (SELECT CAST(count(*) AS BIGINT) FROM dead, now_ WHERE processed_at >= now_.now - INTERVAL 5 MINUTE) AS recent_errors,
  (SELECT max(processed_at) FROM stream) AS last_arrival"""

LATEST_ARRIVALS_SQL = f"""WITH {LIVE_WITH}
SELECT strftime(timezone('America/Sao_Paulo', processed_at AT TIME ZONE 'UTC'), '%H:%M:%S') AS arrived_at,
  strftime(transaction_ts, '%d/%m/%Y %H:%M') AS bought_at, category, round(amount, 2) AS amount,
  merchant_name, customer_state, message_id
FROM stream, now_ WHERE processed_at >= now_.now - INTERVAL 5 MINUTE
ORDER BY processed_at DESC, message_id LIMIT 10"""

INGEST_MEAN_DELAY_SQL = f"""WITH {LIVE_WITH}
SELECT CAST(count(*) AS BIGINT) AS events,
  {ratio('sum(epoch_us(processed_at) - epoch_us(published_at))', 'count(published_at) * 1000', 0)} AS mean_delay_ms
FROM stream, now_ WHERE processed_at >= now_.now - INTERVAL 10 MINUTE"""

ENCODE_EVENTS_SQL = """WITH l AS (SELECT *, CAST(row_id AS DECIMAL(38,0)) AS rid FROM holdout_raw),
lo AS (SELECT min(rid) AS lo FROM l)
SELECT row_id, CAST(json_object(""" + ", ".join(
    f"'{f}', {f}" for f in schemas.REQUIRED_EVENT_FIELDS) + """,
  'published_at', '2026-10-01T00:00:00.000+00:00') AS VARCHAR) AS payload,
  trans_num AS attr_transaction_id, 'replay-holdout' AS attr_source
FROM l, lo WHERE rid >= lo.lo"""
