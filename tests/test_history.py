"""Stored track history and silver tables by day: whole, in parts and in any order."""

import datetime as dt
import types

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators import cleaning
from cadenza.operators.history import TRACK_VERSIONS_SQL, track_versions
from cadenza.plans import history
from cadenza.sources.landed import Landed
from cadenza.sources.passes import PassStore
from tests.compare import assert_same, duck_for, spark_rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_history_matches_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same(jobs.track_history(spark, folder), duck_for(folder), TRACK_VERSIONS_SQL)


def test_history_grows_file_by_file(spark, odd, tmp_path):
    records = Landed(spark, odd).track_records
    whole, parts = PassStore(spark, str(tmp_path / "whole")), PassStore(spark, str(tmp_path / "parts"))
    history.add_to_history(records, whole)
    bucket = F.pmod(F.xxhash64("file_path"), F.lit(3))
    added = [history.add_to_history(records.where(bucket == n), parts) for n in (2, 0, 1)]
    assert min(added) > 0 and history.add_to_history(records, parts) == 0
    assert spark_rows(history.read_history(parts)) == spark_rows(history.read_history(whole))


def test_a_track_that_fills_many_ranges(spark):
    at = dt.datetime(2026, 1, 1)
    told = [("a", 1), ("a", 1), ("a", None), ("a", None), ("b", None), ("a", 1)]
    rows = [("hot", at + dt.timedelta(hours=h), *told[h // 50 % 6]) for h in range(1200)] + [("x", at, "x", 1)]
    found = track_versions(spark.createDataFrame(rows, "track_id string, fetched_at timestamp, name string, popularity bigint"))
    versions = [r for r in found.orderBy("valid_from").collect() if r.track_id == "hot"]
    expected = [(t, n, p) for i, (_, t, n, p) in enumerate(rows[:-1]) if i == 0 or rows[i - 1][2:] != (n, p)]
    assert [(r.valid_from, r.name, r.popularity) for r in versions] == expected
    assert [r.valid_to for r in versions] == [r.valid_from for r in versions[1:]] + [None]


def test_days_match_cleaning_each_day_alone(spark, odd):
    records = Landed(spark, odd).track_records.withColumn("day", F.to_date("fetched_at"))
    stored = jobs.date_backfill(spark, odd).cache()
    days = [r.day for r in records.select("day").distinct().orderBy("day").collect()]
    for day in (days[0], days[len(days) // 2], days[-1]):
        assert spark_rows(stored.where(F.col("day") == day).drop("day")) == spark_rows(cleaning.clean_tracks(records.where(F.col("day") == day)))
    assert stored.count() == stored.select("day", "track_id").distinct().count()


def test_ranges_replace_only_their_days(spark, odd, tmp_path):
    landed = Landed(spark, odd)
    store = PassStore(spark, str(tmp_path))
    with pytest.raises(ValueError):
        history.read_days(store, "tracks")
    days = history.days_with_records(landed)
    history.rebuild_days(landed, store, days[0], days[-1])
    before = {table: spark_rows(history.read_days(store, table)) for table in history.DAILY}
    history.rebuild_days(landed, store, days[3], days[6])
    history.rebuild_days(landed, store, days[1], days[4])
    assert {table: spark_rows(history.read_days(store, table)) for table in history.DAILY} == before
    # Without any records left, a day that is run again has no rows; the others keep theirs.
    empty = types.SimpleNamespace(**{source: getattr(landed, source).limit(0) for source, *_ in history.DAILY.values()})
    history.rebuild_days(empty, store, days[2], days[2])
    assert spark_rows(history.read_days(store, "tracks")) == [r for r in before["tracks"] if r[0] != days[2].isoformat()]
