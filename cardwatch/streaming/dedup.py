"""Drop bus redeliveries before any cleaning: the one stateful step.

A delivery is dropped when one already kept has the same key and arrived
less than the horizon away from it, before or after; otherwise it is kept,
however late it turns up. The key is the transaction id attribute, else the
message id. Only the delivery clock matters, so an event years old is never
dropped for lateness.

What was kept is remembered in a table of keys and delivery times,
partitioned by delivery day and micro-batch. A batch reads only the days it
touches, and only what earlier batches wrote, so a retried batch decides as
it did the first time.

A micro-batch may hold many files of a capture. If a column tells their order,
earlier files count first, just as if each had been a batch of its own.
"""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schemas
from cardwatch.operators.events import attribute
from cardwatch.session import shared_dir

DEFAULT_HORIZON = timedelta(minutes=10)
#: What a batch needs to know of the deliveries kept before it.
KEPT_STORED = "dedup_key string, delivered_at timestamp, delivered_date date, batch_id bigint"
_PARTITIONS = ["delivered_date", "batch_id"]
#: Horizons of one key's time that one task looks through at once.
PIECE = 6
#: Times of one key in a micro-batch that one task looks through; a key with more is shared out over tasks.
FEW = 1_000_000


def dedup_key() -> F.Column:
    return F.coalesce(attribute("transaction_id"), F.col("message_id"))


def _take_in_order(step: int):
    """Of rows (_key, _at) in order within each key, those at least ``step`` away from all taken before them."""
    def run(frames):
        current, taken = None, {}
        for rows in frames:
            free = []
            for key, at in zip(rows["_key"], rows["_at"]):
                if key != current:
                    current, taken = key, {}
                slot = at // step  # holds one taken time at most
                free.append(all(abs(at - taken.get(x, at + step)) >= step for x in (slot - 1, slot, slot + 1)))
                if free[-1]:
                    taken[slot] = at
            yield rows.loc[free, ["_key", "_at"]]
    return run


def _spaced(times: F.Column, after: F.Column, step: int) -> F.Column:
    """Of ascending times, the first at least ``step`` after ``after`` (NULL: the first of all), and so on from there."""
    start = F.struct(after.alias("last"), F.array().cast("array<bigint>").alias("taken"))
    def take(state, t):
        return F.when(F.coalesce(t - state["last"] >= step, F.lit(True)),
                      F.struct(t.alias("last"), F.concat(state["taken"], F.array(t)).alias("taken"))).otherwise(state)
    return F.aggregate(times, start, take, lambda state: state["taken"])


def last_taken(times: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where taking ascending times ``step`` apart ends, for each time within ``step`` of the first at which it can begin.

    Returns (upto, last): beginning at or before ``upto[i]``, but after
    ``upto[i - 1]``, the last time taken is ``last[i]``.
    """
    jump = np.searchsorted(times, times + step)
    jump = np.where(jump < len(times), jump, np.arange(len(times)))
    while (jump[jump] != jump).any():
        jump = jump[jump]
    begins = times[:np.searchsorted(times, times[0] + step) + 1]
    last = times[jump[:len(begins)]]
    final = np.append(last[1:] != last[:-1], True)
    return begins[final], last[final]


def _outcomes(step: int):
    def run(key: tuple, piece: pd.DataFrame) -> pd.DataFrame:
        upto, last = last_taken(np.sort(piece["_at"].to_numpy()), step)
        return pd.DataFrame([(*key, upto, last)], columns=["_key", "_burst", "_piece", "upto", "last"])
    return run


def _taken_before(pieces: DataFrame, step: int) -> DataFrame:
    """(_key, _burst, _piece, _after): the last time taken before each piece of a long burst, NULL for its first piece."""
    by_piece = (pieces.groupBy("_key", "_burst", "_piece")
                .applyInPandas(_outcomes(step), "_key string, _burst bigint, _piece bigint, upto array<bigint>, last array<bigint>"))

    def follow(state, piece):
        skipped = F.size(F.filter(piece["upto"], lambda t: t - state["after"] < step))
        return F.struct(F.coalesce(F.get(piece["last"], skipped), state["after"]).alias("after"),
                        F.concat(state["found"], F.array(F.struct(piece["_piece"].alias("_piece"), state["after"].alias("_after")))).alias("found"))

    start = F.struct(F.lit(None).cast("bigint").alias("after"), F.array().cast("array<struct<_piece:bigint,_after:bigint>>").alias("found"))
    return (by_piece.groupBy("_key", "_burst").agg(F.array_sort(F.collect_list(F.struct("_piece", "upto", "last"))).alias("_pieces"))
            .select("_key", "_burst", F.inline(F.aggregate("_pieces", start, follow, lambda state: state["found"]))))


def _instant() -> F.Column:
    return F.coalesce(F.unix_micros("delivered_at"), F.lit(0))


def _keyed(deliveries: DataFrame, file_order: str = None) -> DataFrame:
    """Deliveries with their key, instant and the order of their file."""
    order = F.coalesce(F.col(file_order).cast("bigint"), F.lit(0)) if file_order else F.lit(0).cast("bigint")
    return (deliveries.withColumn("dedup_key", dedup_key()).withColumn("_key", F.coalesce("dedup_key", F.lit("")))
            .withColumn("_at", _instant()).withColumn("_order", order))


def _apart_from(times: DataFrame, kept_before: DataFrame, step: int) -> DataFrame:
    """Times (_key, _at) at least ``step`` away from those of the same key that were kept before, with their ``_slot``."""
    slot = F.expr(f"_at div {step}")
    before = (kept_before.select(F.coalesce("dedup_key", F.lit("")).alias("_key"), _instant().alias("_at"))
              .select("_key", F.col("_at").alias("_before"), F.explode(F.array(slot - 1, slot, slot + 1)).alias("_slot")))
    return times.withColumn("_slot", slot).alias("t").join(
        before.alias("b"), F.expr(f"t._key = b._key AND t._slot = b._slot AND abs(t._at - b._before) < {step}"), "left_anti")


def _one_each(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """One delivery for each kept key and instant."""
    same_instant = Window.partitionBy("_key", "_at").orderBy("_order", "message_id", "publish_time")
    first = keyed.withColumn("_copy", F.row_number().over(same_instant)).where("_copy = 1")
    return first.join(kept, ["_key", "_at"], "left_semi").drop("_key", "_at", "_order", "_copy")


def dedup_redeliveries(deliveries: DataFrame, kept_before: DataFrame, horizon: timedelta = DEFAULT_HORIZON) -> DataFrame:
    """Deliveries to keep, with their ``dedup_key``, given those kept before (dedup_key, delivered_at).

    Payloads are shuffled once, to leave one delivery for each key and instant.
    All else works on keys and times. Kept deliveries of a key lie at least one
    horizon apart, so a horizon-wide slot of time holds one at most and even a
    key with very many deliveries meets at most three of them in the join.
    A key that is delivered without a pause is split into pieces of time: tasks
    find how each piece ends for every way to enter it, the ends are chained, and
    tasks then pick what each piece keeps.
    Deliveries without a key share one; those without a time share one instant.
    """
    step = horizon // timedelta(microseconds=1)
    keyed = _keyed(deliveries)
    new = _apart_from(keyed.select("_key", "_at").distinct(), kept_before, step)

    # Deliveries on both sides of a quiet horizon cannot affect each other, and no slot has such a pause inside.
    by_slot = Window.partitionBy("_key").orderBy("_slot")
    quiet = F.coalesce(F.col("_first") - F.lag("_last").over(by_slot) >= step, F.lit(True))
    slots = (new.groupBy("_key", "_slot").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
             .withColumn("_begin", F.when(quiet, F.col("_slot")))
             .withColumn("_burst", F.last("_begin", ignorenulls=True).over(by_slot))
             .withColumn("_piece", F.expr(f"(_slot - _burst) div {PIECE}"))
             .withColumn("_long", F.max("_piece").over(Window.partitionBy("_key", "_burst")) > 0))
    pieces = new.join(slots.select("_key", "_slot", "_burst", "_piece", "_long"), ["_key", "_slot"])
    kept = (pieces.groupBy("_key", "_burst", "_piece").agg(F.array_sort(F.collect_list("_at")).alias("_times"))
            .join(_taken_before(pieces.where("_long"), step), ["_key", "_burst", "_piece"], "left")
            .select("_key", F.explode(_spaced(F.col("_times"), F.col("_after"), step)).alias("_at")))
    return _one_each(keyed, kept)


def dedup_few(deliveries: DataFrame, kept_before: DataFrame, horizon: timedelta = DEFAULT_HORIZON, file_order: str = None) -> DataFrame:
    """The same in fewer steps, for keys of which one task can look through all times.

    ``file_order`` names a column of numbers; deliveries with a smaller one count before all others.
    """
    step = horizon // timedelta(microseconds=1)
    keyed = _keyed(deliveries, file_order)
    new = _apart_from(keyed.groupBy("_key", "_at").agg(F.min("_order").alias("_order")), kept_before, step)
    in_order = new.select("_key", "_order", "_at").repartition("_key").sortWithinPartitions("_key", "_order", "_at")
    return _one_each(keyed, in_order.mapInPandas(_take_in_order(step), "_key string, _at bigint"))


def create_kept_table(spark: SparkSession, path: str) -> None:
    """Create the table of kept deliveries empty if absent."""
    spark.createDataFrame([], KEPT_STORED).write.mode("append").partitionBy(*_PARTITIONS).parquet(path)


def new_deliveries(batch: DataFrame, batch_id: int, path: str, horizon: timedelta = DEFAULT_HORIZON, file_order: str = None) -> DataFrame:
    """Deliveries of a micro-batch to keep, given what earlier batches stored at ``path``.

    ``file_order`` names a column of numbers that tells in which order the files of the batch arrived.
    """
    per_key = (batch.groupBy(F.coalesce(dedup_key(), F.lit("")).alias("_key"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("delivered_at").alias("first"), F.max("delivered_at").alias("last")))
    first, last, most = per_key.agg(F.min("first"), F.max("last"), F.max("n")).first()
    near = F.col("delivered_date").between(*[
        F.to_date(F.lit(t).cast("timestamp") + F.lit(by)) for t, by in ((first, -horizon), (last, horizon))])
    before = batch.sparkSession.read.schema(KEPT_STORED).parquet(path).where(near & (F.col("batch_id") < batch_id))
    if (most or 0) <= FEW:
        return dedup_few(batch, before, horizon, file_order).drop(file_order or "")
    busy = per_key.where(F.col("n") > FEW).select("_key")
    keyed = batch.withColumn("_key", F.coalesce(dedup_key(), F.lit("")))
    few, many = (keyed.join(busy, "_key", how).drop("_key") for how in ("left_anti", "left_semi"))
    return dedup_few(few, before, horizon, file_order).drop(file_order or "").unionByName(_file_by_file(many, before, horizon, file_order))


def _file_by_file(deliveries: DataFrame, before: DataFrame, horizon: timedelta, file_order: str = None) -> DataFrame:
    """Deliveries of busy keys to keep: the files follow one another, as each needs to know what was kept of those before it."""
    if not file_order:
        return dedup_redeliveries(deliveries, before, horizon)
    shared_dir(deliveries.sparkSession)
    number = F.coalesce(F.col(file_order).cast("bigint"), F.lit(0))
    kept, before = None, before.select("dedup_key", "delivered_at")
    for n in sorted(x[0] for x in deliveries.select(number).distinct().collect()):
        found = dedup_redeliveries(deliveries.where(number == n).drop(file_order), before, horizon).checkpoint()
        kept = kept.union(found) if kept else found
        before = before.union(found.select("dedup_key", "delivered_at"))
    return kept


def store_kept(kept: DataFrame, batch_id: int, path: str) -> None:
    """Store kept deliveries as those of this batch, in place of what a failed attempt left.

    A day's rows go to one file, or to more if it is large, not to one file from each task.
    """
    (kept.withColumn("delivered_date", F.to_date("delivered_at")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .hint("rebalance", "delivered_date").sortWithinPartitions("delivered_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_PARTITIONS).parquet(path))


def start_dedup(deliveries: DataFrame, path: str, checkpoint: str, horizon: timedelta = DEFAULT_HORIZON) -> StreamingQuery:
    """Store the kept deliveries of a stream, whole, at ``path``; drain what is there and stop."""
    create_kept_table(deliveries.sparkSession, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_kept(new_deliveries(batch, batch_id, path, horizon), batch_id, path)

    return deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_kept(spark: SparkSession, path: str) -> DataFrame:
    """Kept deliveries that ``start_dedup`` stored, with their ``dedup_key``."""
    fields = [*schemas.BUS_SCHEMA.fields, *spark.createDataFrame([], KEPT_STORED).schema.fields]
    schema = type(schemas.BUS_SCHEMA)(list({x.name: x for x in fields}.values()))
    return spark.read.schema(schema).parquet(path).drop(*_PARTITIONS)
