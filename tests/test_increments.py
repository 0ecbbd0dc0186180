"""Silver and cube that grow load by load equal those built from all lines."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import reports
from cardwatch.plans import history, increments
from tests.compare import rows_equal


def _lake():
    return os.path.join(tempfile.mkdtemp(prefix="cardwatch-increments-"), "lake")


def _files(lake):
    return {os.path.join(top, x) for top, _, names in os.walk(os.path.join(lake, "silver")) for x in names if x.endswith(".parquet")}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_folding_equals_a_full_build(spark, data_dir, name):
    folder, lake = os.path.join(data_dir, name), _lake()
    loads = increments.fold_history(spark, folder, lake).collect()
    bronze, silver = history.bronze_of(spark, folder), history.silver_of(spark, folder).where("transaction_id IS NOT NULL")
    stored = increments.read_silver(spark, lake).select(*schemas.SILVER_COLUMNS).cache()
    named = stored.where("transaction_id IS NOT NULL")
    order = ["transaction_id"]
    assert rows_equal(named.orderBy(order).collect(), silver.orderBy(order).collect(), ordered=True) == (True, "")
    assert stored.count() - named.count() == min(1, history.valid_rows(spark, folder).where("transaction_id IS NULL").count())
    assert rows_equal(increments.read_cube(spark, lake).collect(), reports.fraud_cube(stored).collect()) == (True, "")
    assert sum(x.added for x in loads) == stored.count() and sum(x.lines for x in loads) == bronze.count()
    assert len({(x.ingestion_timestamp, x.source_file) for x in loads}) == len(loads) >= len({x.fold for x in loads}) > 1

    files = _files(lake)
    assert increments.fold_loads(spark, bronze, lake).count() == len(loads) and _files(lake) == files


def test_a_fold_that_stops_half_way_is_done_again(spark, data_dir, monkeypatch):
    folder, lake = os.path.join(data_dir, "sf0.001"), _lake()
    bronze = history.bronze_of(spark, folder)
    last = bronze.agg(F.max("ingestion_timestamp")).first()[0]
    increments.fold_loads(spark, bronze.where(F.col("ingestion_timestamp") < F.lit(last)), lake)
    before, files = increments.read_silver(spark, lake).count(), _files(lake)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(reports, "cube_sums", stop)
        with pytest.raises(RuntimeError):
            increments.fold_loads(spark, bronze, lake)
    assert increments.read_silver(spark, lake).count() == before
    increments.fold_loads(spark, bronze, lake)
    assert increments.read_silver(spark, lake).count() == history.silver_of(spark, folder).count()
    assert files <= _files(lake)


def test_a_long_backlog_is_folded_in_few_runs(spark, data_dir):
    folder, lake = tempfile.mkdtemp(prefix="cardwatch-backlog-"), _lake()
    history.configure(spark)
    minutes = F.make_dt_interval(mins=F.pmod(F.xxhash64("row_id"), F.lit(4)).cast("int"))
    (spark.read.parquet(os.path.join(data_dir, "sf0.001", "txn_raw.parquet")).withColumn("ingested_at", F.col("ingested_at") + minutes)
          .write.parquet(os.path.join(folder, "txn_raw.parquet")))
    loads = increments.fold_history(spark, folder, lake).collect()
    times = sorted({x.ingestion_timestamp for x in loads})
    assert len(times) > 2 * increments.RUNS and {x.fold for x in loads} == set(range(increments.RUNS))
    assert [x.fold for x in sorted(loads, key=lambda x: x.ingestion_timestamp)] == sorted(x.fold for x in loads)
    first = history.silver_of(spark, folder).groupBy("ingestion_timestamp").count().collect()
    added = {t: sum(x.added for x in loads if x.ingestion_timestamp == t) for t in times}
    assert {t: n for t, n in added.items() if n} == {x.ingestion_timestamp: x["count"] for x in first}
