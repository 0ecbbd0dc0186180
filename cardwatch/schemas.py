"""Fixed schemas and the names shared by every layer.

Schemas are declared, never inferred: raw files are read by position,
events are parsed into a fixed text struct, and the stream tables keep a
schema decided in advance.
"""

from pyspark.sql import types as T

# The 23 columns of a history or holdout CSV line, in file order.
RAW_COLUMNS = [
    "row_id", "trans_date_trans_time", "cc_num", "merchant", "category", "amt",
    "first", "last", "gender", "street", "city", "state", "zip", "lat", "long",
    "city_pop", "job", "dob", "trans_num", "unix_time", "merch_lat", "merch_long",
    "is_fraud",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

BRONZE_COLUMNS = RAW_COLUMNS + ["ingestion_timestamp", "source_file"]

# Canonical columns shared by silver, the stream table and the unified view.
CORE_COLUMNS = [
    "transaction_id", "card_id", "transaction_ts", "amount", "category",
    "merchant_name", "customer_dob", "customer_lat", "customer_long",
    "customer_state", "city_pop", "merchant_lat", "merchant_long",
]

SILVER_COLUMNS = CORE_COLUMNS + ["is_fraud", "ingestion_timestamp", "source_file"]

SILVER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("transaction_ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("customer_dob", T.DateType()),
    T.StructField("customer_lat", T.DoubleType()),
    T.StructField("customer_long", T.DoubleType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("city_pop", T.LongType()),
    T.StructField("merchant_lat", T.DoubleType()),
    T.StructField("merchant_long", T.DoubleType()),
    T.StructField("is_fraud", T.LongType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

# The nine raw inputs a model needs, in the order the scoring contract lists them.
MODEL_INPUTS = [
    "transaction_ts", "customer_dob", "customer_lat", "customer_long",
    "merchant_lat", "merchant_long", "amount", "category", "city_pop",
]

ML_INPUT_COLUMNS = ["transaction_id"] + MODEL_INPUTS + ["is_fraud", "split_key"]

# Columns the quality gate requires in a layer: the nine inputs and the label.
CONTRACT_COLUMNS = [
    "transaction_ts", "customer_dob", "customer_lat", "customer_long",
    "merchant_lat", "merchant_long", "amount", "category", "city_pop", "is_fraud",
]

# The nine model features, in model order.
FEATURE_COLUMNS = [
    "amount", "log_amount", "category", "hour", "day_of_week", "is_night",
    "age", "distance_km", "city_pop",
]

# The 14 merchant categories the scoring contract accepts, in its order.
CATEGORIES = [
    "entertainment", "food_dining", "gas_transport", "grocery_net", "grocery_pos",
    "health_fitness", "home", "kids_pets", "misc_net", "misc_pos", "personal_care",
    "shopping_net", "shopping_pos", "travel",
]

# Event fields that must be present, non-null and non-empty, in reporting order.
REQUIRED_EVENT_FIELDS = [
    "trans_num", "trans_date_trans_time", "cc_num", "merchant", "category", "amt",
    "lat", "long", "state", "city_pop", "dob", "merch_lat", "merch_long",
]

# Event fields checked for type, in checking order.
TYPED_EVENT_FIELDS = [
    "trans_date_trans_time", "dob", "amt", "lat", "long", "city_pop",
    "merch_lat", "merch_long",
]

EVENT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in REQUIRED_EVENT_FIELDS]
    + [T.StructField("published_at", T.StringType())]
)

# One delivery of a bus message, as captured from the subscription.
BUS_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("attributes", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("payload", T.BinaryType()),
])

STREAM_COLUMNS = CORE_COLUMNS + ["published_at", "processed_at", "message_id"]

STREAM_SCHEMA = T.StructType(
    [f for f in SILVER_SCHEMA.fields if f.name in CORE_COLUMNS]
    + [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("message_id", T.StringType()),
    ]
)

DEAD_LETTER_COLUMNS = [
    "processed_at", "error_reason", "transaction_id", "raw_payload", "message_id",
]

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("message_id", T.StringType()),
])

UNIFIED_COLUMNS = ["origin"] + CORE_COLUMNS + ["is_fraud", "arrived_at"]

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_ts", T.StringType()),
    T.StructField("customer_dob", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("customer_lat", T.DoubleType()),
    T.StructField("customer_long", T.DoubleType()),
    T.StructField("merchant_lat", T.DoubleType()),
    T.StructField("merchant_long", T.DoubleType()),
    T.StructField("city_pop", T.LongType()),
])
