"""Gated layer jobs: gates, blocking, skipping and written tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza import contracts
from cadenza.operators import quality
from cadenza.plans.catalog import Catalog
from cadenza.plans.layers import run_gold, run_silver


def test_silver_run_blocks_after_failure(spark, sf001, tmp_path):
    status, details = run_silver(Catalog(spark, sf001), str(tmp_path / "silver"))
    got = {r["table_name"]: (r["status"], r["rows"]) for r in status.collect()}
    assert got["tracks"][0] == "failed" and got["tracks"][1] > 0
    assert got["audio_features"] == ("blocked", None) and got["artists"] == ("blocked", None)
    assert details["tracks"]["validation"]["invalid"] > 0
    assert not (tmp_path / "silver" / "tracks").exists()
    reports = spark.read.parquet(str(tmp_path / "silver" / "quality_reports")).collect()
    assert [(r["table_name"], r["row_count"]) for r in reports] == [("tracks", got["tracks"][1])]


def test_gold_run_writes_and_tests(spark, sf001, tmp_path):
    cat = Catalog(spark, sf001)
    status, tests = run_gold(spark, cat.silver_tracks, cat.silver_artists, cat.silver_audio_features,
                             str(tmp_path / "gold"), database="gold_test")
    got = {r["table_name"]: r["status"] for r in status.collect()}
    assert got == {"dim_tracks": "written", "dim_artists": "written", "fact_audio_features": "written"}
    assert spark.table("gold_test.dim_tracks").count() == cat.dim_tracks.count()
    assert tests.count() > 0


def test_gold_run_skips_without_tracks(spark, tmp_path):
    empty = spark.createDataFrame([], contracts.SILVER_TRACKS.struct_type())
    status, tests = run_gold(spark, empty, None, None, str(tmp_path / "gold"), database=None)
    assert {r["status"] for r in status.collect()} == {"skipped"} and tests is None


def test_gold_without_artists_uses_unknown(spark, tmp_path):
    tracks = spark.createDataFrame(
        [("t1", "Track One", 80, 210000, False, "a1", "Artist One", "al1", "Album One", None),
         ("t2", "Track Two", 60, 180000, True, "a2", "Artist Two", "al2", "Album Two", None)],
        contracts.SILVER_TRACKS.struct_type())
    status, _ = run_gold(spark, tracks, None, None, str(tmp_path / "gold"), database=None)
    got = {r["table_name"]: r["status"] for r in status.collect()}
    assert got == {"dim_tracks": "written", "dim_artists": "skipped", "fact_audio_features": "skipped"}
    dim = {r["track_id"]: r for r in spark.read.parquet(str(tmp_path / "gold" / "dim_tracks")).collect()}
    assert dim["t1"]["primary_genre"] == "unknown"
    assert dim["t1"]["composite_popularity"] == pytest.approx(0.48)
    assert dim["t2"]["composite_popularity"] == pytest.approx(0.36)


def test_median_imputation(spark):
    from cadenza.operators import gold
    tracks = spark.createDataFrame(
        [("t1", "Track One", 80, None, None, "a1", None, None, None, None),
         ("t2", "Track Two", 60, None, None, "a2", None, None, None, None)],
        contracts.SILVER_TRACKS.struct_type())
    artists = spark.createDataFrame([("a2", "Artist Two", 70, 200000, "rock,indie rock", "rock")],
                                    contracts.SILVER_ARTISTS.struct_type())
    dim = {r["track_id"]: r for r in gold.dim_tracks(tracks, artists).collect()}
    assert dim["t1"]["primary_genre"] == "unknown"
    assert dim["t1"]["composite_popularity"] == pytest.approx(0.6 * 0.8 + 0.4 * 0.7)
    assert dim["t2"]["composite_popularity"] == pytest.approx(0.64)


def test_quality_gate_raises_on_empty(spark):
    empty = spark.createDataFrame([], contracts.SILVER_TRACKS.struct_type())
    with pytest.raises(quality.QualityError, match=r"empty \(0 rows\)"):
        quality.assert_quality(quality.contract_quality_report(empty, contracts.SILVER_TRACKS))


def test_contract_catches_bad_rows(spark):
    df = spark.createDataFrame([("t1", "x", 999, None, None, None, None, None, None, None),
                                ("t2", None, 50, -5, None, None, None, None, None, None)],
                               contracts.SILVER_TRACKS.struct_type()).withColumn("extra", F.lit(1))
    v = quality.validate_contract(df, contracts.SILVER_TRACKS).collect()[0]
    assert (v["total"], v["invalid"], v["samples"]) == (2, 2, ["t1", "t2"])
    rules = {(r["id"], r["column_name"], r["rule"]) for r in
             quality.contract_violations(df, contracts.SILVER_TRACKS).collect()}
    assert {("t1", "popularity", "range"), ("t2", "name", "required"), ("t2", "duration_ms", "range"),
            ("t1", "extra", "extra")} <= rules


def test_duplicate_count_null_keys(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,), (None,)], "k string")
    assert quality.duplicate_count(df, ["k"]).first()[0] == 2
    assert quality.duplicate_count(df, ["absent"]).first()[0] == 0
