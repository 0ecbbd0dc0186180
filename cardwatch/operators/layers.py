"""Bronze, silver and model-input layers of the history.

bronze  raw text + lineage, nothing dropped
silver  typed, valid, one row per transaction id
ml_input  id + nine model inputs + label + sortable time key
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions import (
    parse_date,
    parse_decimal,
    parse_event_time,
    parse_integer,
    strip_merchant_prefix,
)


def bronze_rows(raw: DataFrame, ingestion_timestamp=None, source_file=None) -> DataFrame:
    """The bronze shape: 23 raw text columns plus load time and source file.

    ``ingestion_timestamp`` and ``source_file`` default to the columns
    ``ingested_at`` and ``source_file`` of ``raw``; pass a Column or a value
    (for example the load's ``now``) to stamp them instead.
    """
    ts = _value_or(ingestion_timestamp, F.col("ingested_at")).cast("timestamp")
    src = _value_or(source_file, F.col("source_file")).cast("string")
    return raw.select(*schemas.RAW_COLUMNS, ts.alias("ingestion_timestamp"), src.alias("source_file"))


def _value_or(v, default: Column) -> Column:
    if v is None:
        return default
    return v if isinstance(v, Column) else F.lit(v)


def canonical_fields(r) -> list:
    """Typed canonical core columns from raw text fields.

    ``r`` maps a raw field name to its Column, so the same rules serve CSV
    rows and JSON events.
    """
    return [
        r("trans_num").alias("transaction_id"),
        r("cc_num").alias("card_id"),
        parse_event_time(r("trans_date_trans_time")).alias("transaction_ts"),
        parse_decimal(r("amt")).alias("amount"),
        r("category").alias("category"),
        strip_merchant_prefix(r("merchant")).alias("merchant_name"),
        parse_date(r("dob")).alias("customer_dob"),
        parse_decimal(r("lat")).alias("customer_lat"),
        parse_decimal(r("long")).alias("customer_long"),
        r("state").alias("customer_state"),
        parse_integer(r("city_pop")).alias("city_pop"),
        parse_decimal(r("merch_lat")).alias("merchant_lat"),
        parse_decimal(r("merch_long")).alias("merchant_long"),
    ]


def canonicalize(bronze: DataFrame) -> DataFrame:
    """Rename and type bronze columns; NULL on any parse failure.

    Drops names, address, gender, job, zip, row id and the stale epoch
    column; strips one leading ``fraud_`` from the merchant. Nothing is
    filtered.
    """
    return bronze.select(
        *canonical_fields(F.col),
        parse_integer(F.col("is_fraud")).alias("is_fraud"),
        F.col("ingestion_timestamp").cast("timestamp").alias("ingestion_timestamp"),
        F.col("source_file"),
    )


def in_range(c: Column, bound: float) -> Column:
    """Inclusive range check; NULL and NaN fail."""
    return F.coalesce(c.between(-bound, bound) & ~F.isnan(c), F.lit(False))


def valid_history_row() -> Column:
    """Silver's validity rule for one typed history row."""
    amount = F.col("amount")
    return (
        F.col("transaction_ts").isNotNull()
        & F.coalesce((amount > 0) & ~F.isnan(amount), F.lit(False))
        & F.coalesce(F.col("customer_dob") < F.to_date("transaction_ts"), F.lit(False))
        & in_range(F.col("customer_lat"), 90.0)
        & in_range(F.col("merchant_lat"), 90.0)
        & in_range(F.col("customer_long"), 180.0)
        & in_range(F.col("merchant_long"), 180.0)
        & F.coalesce(F.col("is_fraud").isin(0, 1), F.lit(False))
    )


def filter_valid(typed: DataFrame) -> DataFrame:
    """Keep typed history rows that pass silver's validity rule.

    Rows are built whole before the rule sees them. Otherwise Spark moves the
    rule ahead of the typing and parses the text anew for each comparison.
    """
    return typed.select(F.inline(F.array(F.struct("*")))).where(valid_history_row())


def first_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """One row per ``key`` (NULL keys together count as one), the first by ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so even a key holding a large share of the rows ships at most
    one row per map task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedup_first_ingested(valid: DataFrame) -> DataFrame:
    """One row per transaction id: the first loaded copy.

    Ordered by load time, then source file; the remaining columns only make
    the choice among exact ties repeatable.
    """
    tie = [c for c in schemas.SILVER_COLUMNS
           if c not in ("transaction_id", "ingestion_timestamp", "source_file")]
    order = [F.col("ingestion_timestamp").asc(), F.col("source_file").asc()] + [
        F.col(c).asc_nulls_first() for c in tie
    ]
    return first_per_key(valid, "transaction_id", order)


def silver(bronze: DataFrame) -> DataFrame:
    """bronze -> canonicalize -> filter_valid -> dedup, in that order, so an
    invalid copy never displaces a valid one."""
    return dedup_first_ingested(filter_valid(canonicalize(bronze)))


def event_date(ts="transaction_ts") -> Column:
    """UTC day of a timestamp, the partition column of day-laid-out tables."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def ml_input(silver_df: DataFrame) -> DataFrame:
    """Id, the nine raw inputs, the label and a text time key that sorts as time."""
    return silver_df.select(
        "transaction_id", *schemas.MODEL_INPUTS, "is_fraud",
        F.date_format("transaction_ts", "yyyy-MM-dd HH:mm:ss").alias("split_key"),
    )
