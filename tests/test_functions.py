"""Column expressions and file readers on small rows built by the tests."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.dates import parse_release_date
from cadenza.functions.genres import tag_category, tags_category
from cadenza.functions.numeric import clip_unit, scale_range
from cadenza.sources import bronze
from cadenza.sources.landed import TRACK_PAYLOAD


def test_release_dates(spark):
    cases = {"1985": "1985-01-01", "2023-06": "2023-06-01", "2023-06-15": "2023-06-15", " 2020": "2020-01-01",
             "\t1999-02-28 ": "1999-02-28", "0000": None, "2019-13-01": None, "1999-02-30": None, "": None,
             "2019-1-1": None, "junk": None, "2020-02-29": "2020-02-29", "0000-01-01": None}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r["raw"]: (r["d"].date().isoformat() if r["d"] else None)
           for r in df.select("raw", parse_release_date(F.col("raw")).alias("d")).collect()}
    assert got == cases


@pytest.mark.parametrize("tag,category", [
    ("dance pop", "pop"), ("deep house", "electronic"), ("trap", "hip-hop"), ("indie rock", "rock"),
    ("bebop", "jazz"), ("neo soul", "r-n-b"), ("orchestra", "classical"), ("unrecognized", "other"),
    ("synth-pop", "electronic"), ("folk rock", "folk"), ("chamber pop", "classical"), ("r-n-b", "other"),
    ("Hip Hop", "hip-hop"), ("R&B", "r-n-b"), ("Bossa Nova", "latin"), ("BLUEGRASS", "country")])
def test_tag_category(spark, tag, category):
    assert spark.range(1).select(tag_category(F.lit(tag))).first()[0] == category


def test_tags_category_uses_rule_order(spark):
    df = spark.createDataFrame([(["pop", "rap"],), ([],), (None,), ([None, "jazz"],)], "g array<string>")
    got = [r[0] for r in df.select(tags_category(F.col("g"))).collect()]
    assert got == ["hip-hop", "other", "other", "jazz"]


def test_scaling_keeps_nulls(spark):
    df = spark.createDataFrame([(0.0,), (11.0,), (5.0,), (-3.0,), (None,)], "k double")
    got = [r[0] for r in df.select(scale_range(F.col("k"), 0.0, 11.0)).collect()]
    assert got[:2] == [0.0, 1.0] and abs(got[2] - 5 / 11) < 1e-12 and got[3] == 0.0 and got[4] is None
    df = spark.createDataFrame([(1.5,), (-0.1,), (None,)], "x double")
    assert [r[0] for r in df.select(clip_unit(F.col("x"))).collect()] == [1.0, 0.0, None]


def test_json_array_files(spark, tmp_path):
    # made-up landed files for the test, including a corrupt one and a non-array one
    folder = tmp_path / "tracks" / "2026-03-01"
    folder.mkdir(parents=True)
    good = [{"id": "t1", "name": "Track One", "popularity": 70}, None, {"id": "t2", "name": "Two"}]
    (folder / "tracks_20260301T000000Z.json").write_text(json.dumps(good))
    (folder / "tracks_20260301T000001Z.json").write_text("[{not json")
    (folder / "tracks_20260301T000002Z.json").write_text(json.dumps({"id": "t3"}))
    df = bronze.read_json_arrays(spark, str(tmp_path / "tracks"), TRACK_PAYLOAD)
    rows = sorted((r["pos"], r["id"]) for r in df.collect())
    assert rows == [(0, "t1"), (2, "t2")]


@pytest.mark.parametrize("name", ["../etc", "..", "a/b", "a\\b", ".hidden", ""])
def test_unsafe_partitions_rejected(spark, tmp_path, name):
    df = spark.createDataFrame([(1, "x", name)], "batch_id long, id string, p string").withColumn(
        "fetched_at", F.current_timestamp())
    with pytest.raises(bronze.UnsafePartition):
        bronze.write_bronze(df, str(tmp_path / "out"), "tracks", "p")
    assert not (tmp_path / "out").exists()


def test_bronze_round_trip_and_retry(spark, tmp_path):
    df = spark.createDataFrame(
        [(7, "t1", "short_term"), (7, "t2", "short_term"), (8, "t3", "medium_term")],
        "batch_id long, id string, time_range string").withColumn(
        "fetched_at", F.to_timestamp(F.lit("2026-03-01 23:59:59")))
    root = str(tmp_path / "b")
    assert bronze.write_bronze(df, root, "user_top_tracks", "time_range") == 3
    assert bronze.write_bronze(df.where("batch_id = 7"), root, "user_top_tracks", "time_range") == 2
    schema = T.StructType(TRACK_PAYLOAD.fields + [T.StructField("time_range", T.StringType())])
    back = bronze.read_bronze_files(spark, root, schema)
    assert sorted(r["id"] for r in back.collect()) == ["t1", "t2", "t3"]
    summary = sorted(tuple(r) for r in bronze.landed_summary(back).collect())
    assert [(a, b, c.isoformat(), d) for a, b, c, d in summary] == [
        ("user_top_tracks", "medium_term", "2026-03-01", 1), ("user_top_tracks", "short_term", "2026-03-01", 2)]
    assert bronze.write_bronze(df.limit(0), str(tmp_path / "empty"), "user_top_tracks", "time_range") == 0
    assert not (tmp_path / "empty").exists()


def test_unwrap_envelopes(spark):
    # made-up response bodies for the test
    bodies = spark.createDataFrame(
        [("f1", '{"tracks": {"items": [{"id": "t1", "name": "A"}, null, {"id": "t2"}]}}'),
         ("f2", '{"tracks": {"items": []}}'), ("f3", "not json")],
        "file string, body string")
    got = bronze.unwrap_responses(bodies, "search", TRACK_PAYLOAD)
    assert sorted((r["file"], r["pos"], r["id"]) for r in got.collect()) == [("f1", 0, "t1"), ("f1", 2, "t2")]
    follows = spark.createDataFrame([("g", '{"artists": {"items": [{"id": "a1"}]}}')], "file string, body string")
    schema = T.StructType([T.StructField("id", T.StringType())])
    assert [r["id"] for r in bronze.unwrap_responses(follows, "followed_artists", schema).collect()] == ["a1"]


def test_optional_table(spark, tmp_path):
    from cadenza.sources.tables import read_table, write_table
    schema = T.StructType([T.StructField("x", T.LongType())])
    assert read_table(spark, str(tmp_path / "missing"), schema, optional=True).count() == 0
    with pytest.raises(Exception):
        read_table(spark, str(tmp_path / "missing"), schema)
    write_table(spark.range(3).withColumnRenamed("id", "x"), str(tmp_path / "t"))
    assert read_table(spark, str(tmp_path / "t"), schema).count() == 3


def test_arrival_ignores_partitioning(spark, sf001):
    from cadenza.operators.cleaning import read_bronze
    from cadenza.sources.landed import Landed
    tr = Landed(spark, sf001).track_records
    a = sorted(tuple(r) for r in read_bronze(tr).collect())
    b = sorted(tuple(r) for r in read_bronze(tr.repartition(7, "id")).collect())
    assert a == b and [r[2] for r in sorted(a, key=lambda r: (r[0].encode(), r[1]))] == list(range(1, len(a) + 1))
