"""One busy key in the redelivery rule, and the time split on ties and NULLs, against plain loops on made-up rows."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.operators.sampling import sequential_split
from cardwatch.streaming.dedup import dedup_redeliveries, last_taken

DELIVERIES = ("message_id string, publish_time timestamp, delivered_at timestamp, payload binary, "
              "attributes array<struct<key:string,value:string>>")
START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def plain_kept(times: list[int], step: int) -> list[int]:
    kept = []
    for t in sorted(set(times)):
        if not kept or t - kept[-1] >= step:
            kept.append(t)
    return kept


def test_ends_of_a_piece_for_every_beginning():
    rng = random.Random(5)
    for _ in range(200):
        times = sorted(rng.sample(range(300), rng.randint(1, 60)))
        upto, last = last_taken(np.array(times), 25)
        for begin in (t for t in times if t < times[0] + 25):
            assert last[np.searchsorted(upto, begin)] == plain_kept([t for t in times if t >= begin], 25)[-1]


def test_a_key_without_pauses_keeps_what_a_plain_loop_keeps(spark):
    rng = random.Random(3)
    seconds = {"busy": [rng.randrange(0, 86400) for _ in range(4000)],
               "steady": list(range(0, 40000, 599)),
               "pauses": [x + rng.randrange(0, 5000) for x in range(0, 80000, 16000) for _ in range(30)],
               "once": [70]}
    rows = [(f"{key}-{i}", START, START + timedelta(seconds=s), b"{}", [("transaction_id", key)])
            for key, times in seconds.items() for i, s in enumerate(times)]
    deliveries = spark.createDataFrame(rows, DELIVERIES)
    nothing = spark.createDataFrame([], "dedup_key string, delivered_at timestamp")
    found = {}
    for key, at in dedup_redeliveries(deliveries, nothing).select("dedup_key", F.unix_seconds("delivered_at")).collect():
        found.setdefault(key, []).append(at - int(START.timestamp()))
    assert {key: sorted(times) for key, times in found.items()} == {key: plain_kept(times, 600) for key, times in seconds.items()}


@pytest.mark.parametrize("fraction", [0.01, 0.2, 0.5, 0.97])
def test_split_with_ties_and_nulls(spark, fraction):
    rng = random.Random(8)
    rows = [(rng.choice([None, "a", "b", "c", "d"]), None if rng.random() < 0.1 else START + timedelta(hours=12 * rng.randrange(8)))
            for _ in range(90)]
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or START, r[0] is not None, r[0] or ""))
    rank = {row: i for i, row in enumerate(order)}
    cut = rank[order[len(rows) - max(int(len(rows) * fraction + 1e-9), 1)]]
    ml = spark.createDataFrame(rows, "transaction_id string, transaction_ts timestamp")
    split = sequential_split(ml, fraction).select("transaction_id", F.unix_seconds("transaction_ts"), "split").collect()
    expected = [(i, t and int(t.timestamp()), "eval" if rank[i, t] >= cut else "train") for i, t in rows]
    assert sorted(map(str, map(tuple, split))) == sorted(map(str, expected))


def test_split_of_no_rows(spark):
    ml = spark.createDataFrame([], "transaction_id string, transaction_ts timestamp")
    assert sequential_split(ml).collect() == []
