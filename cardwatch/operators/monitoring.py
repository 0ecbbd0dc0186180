"""History and live data as one view, and the reports that watch the stream.

Look-back reports take ``now`` as an argument (a value or a Column, such
as a scalar subquery over the capture) instead of reading the clock, so
they are repeatable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions.arith import ratio_half_up
from cardwatch.operators.layers import first_per_key

SAO_PAULO = "America/Sao_Paulo"


def _at(now) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def dedup_first_arrival(stream: DataFrame) -> DataFrame:
    """One row per transaction id over all time: the earliest processed,
    then the smallest message id as text."""
    return first_per_key(stream, "transaction_id",
                         [F.col("processed_at").asc(), F.col("message_id").asc()])


def unified_view(silver_df: DataFrame, first_arrivals: DataFrame) -> DataFrame:
    """Silver rows (origin 'batch') plus first arrivals (origin 'stream').

    No dedup across the two sides: an id on both appears twice. The stream
    side has no label.
    """
    batch = silver_df.select(F.lit("batch").alias("origin"), *schemas.CORE_COLUMNS,
                             F.col("is_fraud"), F.col("ingestion_timestamp").alias("arrived_at"))
    live = first_arrivals.select(F.lit("stream").alias("origin"), *schemas.CORE_COLUMNS,
                                 F.lit(None).cast("bigint").alias("is_fraud"),
                                 F.col("processed_at").alias("arrived_at"))
    return batch.unionByName(live)


def time_slice(view: DataFrame, start, end) -> DataFrame:
    """View rows with start <= transaction_ts <= end, in time order."""
    return (view.where(F.col("transaction_ts").between(_at(start), _at(end)))
            .select("origin", "transaction_id", "transaction_ts",
                    F.date_format("transaction_ts", "dd/MM/yyyy HH:mm:ss").alias("shown_at"),
                    "category", F.round("amount", 2).alias("amount"), "is_fraud")
            .orderBy("transaction_ts", "transaction_id"))


def origin_summary(view: DataFrame) -> DataFrame:
    """Per origin: count, first and last transaction time, last arrival."""
    return (view.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.min("transaction_ts").alias("first_transaction"),
                 F.max("transaction_ts").alias("last_transaction"),
                 F.max("arrived_at").alias("last_arrival"))
            .orderBy("origin"))


def duplicate_audit(stream: DataFrame, view: DataFrame) -> DataFrame:
    """Stream rows, their distinct ids, and stream rows in the view."""
    in_view = view.agg(F.count_if(F.col("origin") == "stream")).scalar()
    return stream.agg(F.count(F.lit(1)).alias("table_rows"),
                      F.count_distinct("transaction_id").alias("distinct_ids"),
                      in_view.alias("view_rows"))


def _since(df: DataFrame, now, minutes: int) -> DataFrame:
    return df.where(F.col("processed_at") >= _at(now) - F.make_dt_interval(mins=F.lit(minutes)))


def ingest_latency(stream: DataFrame, now, minutes: int = 10) -> DataFrame:
    """Count, mean and approximate p95 of publish-to-processing delay (ms)
    over the last ``minutes``; rows without a publish time only count."""
    recent = _since(stream, now, minutes)
    delay_us = F.unix_micros("processed_at") - F.unix_micros("published_at")
    return recent.agg(
        F.count(F.lit(1)).alias("events"),
        ratio_half_up(F.sum(delay_us), F.count(delay_us) * F.lit(1000), 0).alias("mean_delay_ms"),
        F.percentile_approx(delay_us / F.lit(1000.0), 0.95).cast("double").alias("p95_delay_ms"))


def errors_by_reason(errors: DataFrame, now, days: int = 1) -> DataFrame:
    """Refusals per reason since ``days`` ago (by UTC date), with the
    smallest payload as a repeatable sample and the latest time."""
    since = F.date_sub(F.to_date(_at(now)), days)
    return (errors.where(F.to_date("processed_at") >= since)
            .groupBy("error_reason")
            .agg(F.count(F.lit(1)).alias("errors"),
                 F.min("raw_payload").alias("sample_payload"),
                 F.max("processed_at").alias("latest_at"))
            .orderBy(F.col("errors").desc(), "error_reason"))


def throughput_per_minute(stream: DataFrame, now, minutes: int = 30) -> DataFrame:
    """Events stored per processing minute over the last ``minutes``, newest first."""
    return (_since(stream, now, minutes)
            .groupBy(F.date_trunc("minute", "processed_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.col("minute").desc()))


def stream_health(stream: DataFrame, errors: DataFrame, now, minutes: int = 5) -> DataFrame:
    """Recent valid events, recent errors, and the last arrival ever."""
    cut = _at(now) - F.make_dt_interval(mins=F.lit(minutes))
    bad = errors.agg(F.count_if(F.col("processed_at") >= cut)).scalar()
    return stream.agg(F.count_if(F.col("processed_at") >= cut).alias("recent_valid"),
                      bad.alias("recent_errors"),
                      F.max("processed_at").alias("last_arrival"))


def latest_arrivals(stream: DataFrame, now, zone: str = SAO_PAULO, k: int = 10,
                    minutes: int = 5) -> DataFrame:
    """The newest ``k`` stored events of the last ``minutes``: arrival in
    ``zone`` beside the purchase time in UTC."""
    return (_since(stream, now, minutes)
            .orderBy(F.col("processed_at").desc(), F.col("message_id").asc())
            .limit(k)
            .select(F.date_format(F.from_utc_timestamp("processed_at", zone), "HH:mm:ss").alias("arrived_at"),
                    F.date_format("transaction_ts", "dd/MM/yyyy HH:mm").alias("bought_at"),
                    "category", F.round("amount", 2).alias("amount"), "merchant_name",
                    "customer_state", "message_id"))


def replay_reconciliation(replayed: DataFrame, stream: DataFrame, refused: DataFrame) -> DataFrame:
    """For every line of a replayed file: was its transaction stored, refused, or lost?

    Ids match as exact text. A NULL or empty id matches nothing and is
    'missing'; a transaction that was refused first and accepted later is
    'stored'.
    """
    named = F.col("transaction_id") != ""
    arrived = stream.where(named).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("stored"), F.min("processed_at").alias("first_arrival"))
    errors = refused.where(named).groupBy("transaction_id").agg(F.count(F.lit(1)).alias("refused"))
    stored, rejected = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("stored", "refused"))
    return (replayed.select("row_id", F.col("trans_num").alias("transaction_id"))
            .join(arrived, "transaction_id", "left").join(errors, "transaction_id", "left")
            .select("row_id", "transaction_id", stored.alias("stored"), rejected.alias("refused"), "first_arrival",
                    F.when(stored > 0, "stored").when(rejected > 0, "refused").otherwise("missing").alias("status")))
