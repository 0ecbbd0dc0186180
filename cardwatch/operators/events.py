"""Bus events: encode, parse, classify, route and turn refusals into dead letters.

Every step is a column expression over a whole DataFrame of deliveries,
so the same code runs in a batch job and inside a streaming micro-batch.
A bad event only ever becomes a row with a reason; nothing here raises.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.functions import parse_iso_instant
from cardwatch.operators.layers import canonical_fields, in_range

# Reason codes of refused events; they are data and keep their original spelling.
REASON_NOT_JSON = "json_invalido"
REASON_MISSING = "campo_ausente:"
REASON_BAD_TYPE = "tipo_invalido:"
REASON_NOT_POSITIVE = "valor_nao_positivo"
REASON_BORN_AFTER = "nascimento_apos_transacao"
REASON_OUT_OF_RANGE = "fora_do_intervalo:"
REASON_SINK = "falha_sink:"

MAX_PAYLOAD_CHARS = 10_000
REPLAY_SOURCE = "replay-holdout"

# Raw event field -> canonical name, for the range checks in their order.
RANGE_CHECKS = [
    ("lat", "customer_lat", 90.0),
    ("long", "customer_long", 180.0),
    ("merch_lat", "merchant_lat", 90.0),
    ("merch_long", "merchant_long", 180.0),
]


def attribute(name: str, attributes: str = "attributes") -> Column:
    """Value of the first message attribute called ``name`` (exact case), else NULL.

    Found by position in the array of keys, which stays inside generated
    code (no lambda, no map that could refuse a repeated key).
    """
    pos = F.array_position(F.col(f"{attributes}.key"), F.lit(name))
    return F.get(F.col(attributes), (pos - 1).cast("int"))["value"]


def read_envelope(deliveries: DataFrame) -> DataFrame:
    """Deliveries with the two attributes the pipeline uses pulled out."""
    return deliveries.select(
        "message_id", "publish_time", "delivered_at", "payload",
        attribute("transaction_id").alias("attr_transaction_id"),
        attribute("source").alias("attr_source"))


def payload_text(payload: Column) -> Column:
    """Payload bytes as text, or NULL when they are not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, nothing before or after.

    The object is parsed twice, once as the only member of an object and
    once as the only element of an array; trailing text that one wrapper
    would ignore breaks the other, so only a lone object passes both.
    """
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(
        (F.size(F.try_variant_get(as_member, "$", "map<string,variant>")) == 1)
        & (F.size(F.try_variant_get(as_element, "$", "array<variant>")) == 1)
        & F.try_variant_get(as_element, "$[0]", "map<string,variant>").isNotNull(),
        F.lit(False))


def _field(name: str) -> Column:
    """An event field as text; absent, JSON null and empty text are NULL."""
    return F.col(f"f_{name}")


def with_event(deliveries: DataFrame) -> DataFrame:
    """Adds ``payload_text``, ``is_object``, the event fields as text
    (``f_<field>``) and their typed canonical values.

    A JSON number keeps its text; unknown keys are ignored; key names
    match exactly. Each field is parsed once, in its own column.
    """
    text = payload_text(F.col("payload"))
    # Each parse sits behind a one-row generator: a later filter on the
    # reason cannot be pushed below it, so the JSON is parsed once per row
    # instead of once per field reference.
    checked = deliveries.select("*", F.inline(F.array(F.struct(
        text.alias("payload_text"), is_json_object(text).alias("is_object")))))
    fields = schemas.REQUIRED_EVENT_FIELDS + ["published_at"]
    raw = T.StructType([T.StructField(f"r_{f}", T.StringType()) for f in fields])
    event = F.from_json(F.when(F.col("is_object"), F.col("payload_text")), schemas.EVENT_SCHEMA)
    parsed = checked.select("*", F.inline(F.array(event.cast(raw))))
    parsed = parsed.select(*checked.columns, *[F.nullif(F.col(f"r_{f}"), F.lit("")).alias(f"f_{f}") for f in fields])
    return parsed.select("*", *typed_event_columns_from_text())


def typed_event_columns_from_text() -> list:
    return canonical_fields(_field) + [
        parse_iso_instant(_field("published_at")).alias("published_at")]


def _first_named(checks) -> Column:
    """The name of the first failing check, else NULL."""
    return F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in checks])


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# Raw event field -> its typed canonical column.
TYPED_FROM = {
    "trans_date_trans_time": "transaction_ts", "dob": "customer_dob", "amt": "amount",
    "lat": "customer_lat", "long": "customer_long", "city_pop": "city_pop",
    "merch_lat": "merchant_lat", "merch_long": "merchant_long",
}


def reason() -> Column:
    """First failing rule of an event prepared by ``with_event``."""
    missing = F.concat_ws(",", *[F.when(_field(f).isNull(), F.lit(f)) for f in schemas.REQUIRED_EVENT_FIELDS])

    def parsed_ok(raw):
        c = F.col(TYPED_FROM[raw])
        return _finite(c) if raw not in ("trans_date_trans_time", "dob", "city_pop") else c.isNotNull()
    bad_type = _first_named([(f, ~parsed_ok(f)) for f in schemas.TYPED_EVENT_FIELDS])
    out_of_range = _first_named([(canon, ~in_range(F.col(canon), bound)) for _, canon, bound in RANGE_CHECKS])
    return (F.when(~F.col("is_object"), F.lit(REASON_NOT_JSON))
            .when(missing != "", F.concat(F.lit(REASON_MISSING), missing))
            .when(bad_type.isNotNull(), F.concat(F.lit(REASON_BAD_TYPE), bad_type))
            .when(F.col("amount") <= 0, F.lit(REASON_NOT_POSITIVE))
            .when(F.col("customer_dob") >= F.to_date("transaction_ts"), F.lit(REASON_BORN_AFTER))
            .when(out_of_range.isNotNull(), F.concat(F.lit(REASON_OUT_OF_RANGE), out_of_range)))


def classify(deliveries: DataFrame) -> DataFrame:
    """Each delivery with its event parsed once, its reason (NULL = valid)
    and ``processed_at`` = the delivery time."""
    return (with_event(deliveries)
            .withColumn("reason", reason())
            .withColumn("processed_at", F.col("delivered_at")))


def classify_events(deliveries: DataFrame) -> DataFrame:
    """message_id, delivered_at and the first failing reason (NULL = valid)."""
    return classify(deliveries).select("message_id", "delivered_at", "reason")


def parse_events(deliveries: DataFrame) -> DataFrame:
    """Typed canonical rows of deliveries whose payload is a JSON object."""
    return (with_event(deliveries).where("is_object")
            .select(*schemas.CORE_COLUMNS, "published_at",
                    F.col("delivered_at").alias("processed_at"), "message_id"))


def stream_rows(classified: DataFrame) -> DataFrame:
    """The stream-table row of each classified delivery."""
    return classified.select(*schemas.STREAM_COLUMNS)


def dead_letter_rows(classified: DataFrame, reason_col: Column) -> DataFrame:
    """Dead-letter rows: reason, id (payload's, else the attribute's),
    payload decoded with replacement characters and cut to 10,000 characters."""
    payload_id = F.when(F.col("is_object"), _field("trans_num"))
    return classified.select(
        F.col("processed_at"),
        reason_col.alias("error_reason"),
        F.coalesce(payload_id, attribute("transaction_id")).alias("transaction_id"),
        F.substring(F.make_valid_utf8(F.col("payload").cast("string")), 1, MAX_PAYLOAD_CHARS).alias("raw_payload"),
        F.col("message_id"))


def dead_letters(classified: DataFrame) -> DataFrame:
    """The error row of each refused delivery."""
    return dead_letter_rows(classified.where(F.col("reason").isNotNull()), F.col("reason"))


def route_events(classified: DataFrame) -> DataFrame:
    """Each delivery sent to exactly one output: 'valid' or 'error'."""
    return classified.select(
        "message_id", "delivered_at",
        F.when(F.col("reason").isNull(), "valid").otherwise("error").alias("output"))


def sink_refusal() -> Column:
    """Why the stream table would refuse a valid row (its NOT NULL columns), else NULL."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c))
                                 for c in ("transaction_id", "transaction_ts", "processed_at")])
    return F.when(missing != "", F.concat(F.lit(REASON_SINK + "null:"), missing))


def sink_rejects(classified: DataFrame) -> DataFrame:
    """Valid rows the stream table would refuse, as dead letters tagged
    ``falha_sink:``. Checked before the write, since a file sink refuses nothing."""
    valid = classified.where(F.col("reason").isNull()).withColumn("_refusal", sink_refusal())
    return dead_letter_rows(valid.where(F.col("_refusal").isNotNull()), F.col("_refusal"))


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Valid rows the stream table accepts."""
    return stream_rows(classified.where(F.col("reason").isNull() & sink_refusal().isNull()))


def merge_errors(*error_frames: DataFrame) -> DataFrame:
    """Union of dead-letter frames, repeats kept."""
    cols = schemas.DEAD_LETTER_COLUMNS
    return reduce(DataFrame.unionByName, [df.select(*cols) for df in error_frames])


def encode_events(holdout: DataFrame, offset: int = 0, limit=None,
                  published_at: str = "2026-10-01T00:00:00.000+00:00") -> DataFrame:
    """Turn a slice of holdout lines into bus messages.

    Lines are taken by numeric ``row_id`` from its minimum plus ``offset``,
    ``limit`` of them (all when None). The payload is a JSON object of the
    13 event fields as text (NULL as JSON null) plus ``published_at``; no
    label, names or address. The id travels as an attribute.
    """
    rid = F.col("row_id").try_cast("decimal(38,0)")
    lo = holdout.agg(F.min(rid)).scalar()
    taken = holdout.where(rid >= lo + F.lit(offset))
    if limit is not None:
        taken = taken.where(rid <= lo + F.lit(offset + limit - 1))
    fields = [F.col(f).alias(f) for f in schemas.REQUIRED_EVENT_FIELDS]
    payload = F.to_json(F.struct(*fields, F.lit(published_at).alias("published_at")),
                        {"ignoreNullFields": "false"})
    return taken.select("row_id", payload.alias("payload"),
                        F.col("trans_num").alias("attr_transaction_id"),
                        F.lit(REPLAY_SOURCE).alias("attr_source"))
