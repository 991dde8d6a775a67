"""Declared data tests over the staging views and the gold tables.

Each table is scanned once for all of its not-null and range checks (one fused
aggregate) and once per uniqueness check (one ``groupBy``), and the results are
unioned into one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators import gold
from cadenza.operators.cleaning import CLEAN_ARTISTS_SQL, CLEAN_AUDIO_FEATURES_SQL, CLEAN_TRACKS_SQL
from cadenza.operators.gold import DIM_ARTISTS_SQL, DIM_TRACKS_SQL, FACT_AUDIO_FEATURES_SQL
from cadenza.operators.quality import not_null_counts, range_failure_counts, unique_failures
from cadenza.plans.catalog import Catalog

UNIT = (0.0, 1.0)

# Declared tests: model -> (unique columns, not-null columns, {column: (min, max)}).
DECLARED_TESTS: dict[str, tuple[list[str], list[str], dict[str, tuple]]] = {
    "stg_silver_tracks": (["track_id"], ["track_id", "name"], {}),
    "stg_silver_artists": (["artist_id"], ["artist_id", "artist_name", "primary_genre"], {}),
    "stg_silver_audio_features": (["track_id"], ["track_id", "danceability", "energy", "tempo"],
                                  {"danceability": UNIT, "energy": UNIT, "tempo": UNIT}),
    "dim_tracks": (["track_id"], ["track_id", "name", "composite_popularity", "primary_genre"],
                   {"track_popularity": (0, 100), "composite_popularity": UNIT}),
    "dim_artists": (["artist_id"], ["artist_id", "artist_name", "primary_genre"],
                    {"popularity": (0, 100)}),
    "fact_audio_features": (["track_id"], ["track_id", "primary_artist_id", "album_id", "danceability",
                                           "energy", "tempo"],
                            {"danceability": UNIT, "energy": UNIT, "tempo": UNIT}),
}

# Uniqueness checks on ids: model name -> (table, id column).
UNIQUE_CHECKS = [
    ("dim_tracks", "track_id"), ("dim_artists", "artist_id"), ("fact_audio_features", "track_id"),
    ("silver_tracks", "track_id"), ("silver_artists", "artist_id"), ("silver_audio_features", "track_id"),
]

# Not-null checks on required gold columns.
NOT_NULL_CHECKS = {
    "dim_tracks": ["track_id", "name", "primary_genre", "composite_popularity"],
    "dim_artists": ["artist_id", "artist_name", "primary_genre"],
    "fact_audio_features": ["track_id", "primary_artist_id", "album_id", "danceability", "energy", "tempo"],
}

# Range checks on gold columns (inclusive; None means unbounded).
RANGE_CHECKS = {
    "dim_tracks": {"track_popularity": (0, 100), "composite_popularity": UNIT},
    "dim_artists": {"popularity": (0, 100), "followers": (0, None)},
    "fact_audio_features": {c: UNIT for c in ["danceability", "energy", "valence", "tempo", "speechiness",
                                              "acousticness", "instrumentalness", "liveness"]}
    | {"mode": (0, 1)},
}


def models(cat: Catalog) -> dict[str, DataFrame]:
    staging_tracks = gold.staging_tracks(cat.silver_tracks)
    staging_artists = gold.staging_artists(cat.silver_artists)
    return {
        "silver_tracks": cat.silver_tracks,
        "silver_artists": cat.silver_artists,
        "silver_audio_features": cat.silver_audio_features,
        "stg_silver_tracks": staging_tracks,
        "stg_silver_artists": staging_artists,
        "stg_silver_audio_features": cat.silver_audio_features,
        "dim_tracks": cat.dim_tracks,
        "dim_artists": cat.dim_artists,
        "fact_audio_features": cat.fact_audio_features,
    }


def test_unique(cat: Catalog) -> DataFrame:
    m = models(cat)
    out = None
    for model, column in UNIQUE_CHECKS:
        part = unique_failures(m[model], model, column)
        out = part if out is None else out.unionByName(part)
    return out


def test_not_null(cat: Catalog) -> DataFrame:
    m = models(cat)
    out = None
    for model, columns in NOT_NULL_CHECKS.items():
        part = not_null_counts(m[model], model, columns)
        out = part if out is None else out.unionByName(part)
    return out


def test_accepted_range(cat: Catalog) -> DataFrame:
    m = models(cat)
    out = None
    for model, bounds in RANGE_CHECKS.items():
        part = range_failure_counts(m[model], model, bounds)
        out = part if out is None else out.unionByName(part)
    return out


def test_suite(cat: Catalog) -> DataFrame:
    """Every declared test: ``(model, column_name, test, failures, passed)``."""
    m = models(cat)
    parts = []
    for model, (unique_cols, not_null_cols, bounds) in DECLARED_TESTS.items():
        df = m[model]
        for c in unique_cols:
            dups = unique_failures(df, model, c).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("f"))
            parts.append(dups.select(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                                     F.lit("unique").alias("test"), F.col("f").cast("bigint").alias("failures")))
        if not_null_cols:
            parts.append(not_null_counts(df, model, not_null_cols).withColumn("test", F.lit("not_null"))
                         .select("model", "column_name", "test", "failures"))
        if bounds:
            parts.append(range_failure_counts(df, model, bounds).withColumn("test", F.lit("accepted_range"))
                         .select("model", "column_name", "test", "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


# --- DuckDB forms of the same checks -------------------------------------------------

_SQL_MODELS = {
    "silver_tracks": CLEAN_TRACKS_SQL,
    "silver_artists": CLEAN_ARTISTS_SQL,
    "silver_audio_features": CLEAN_AUDIO_FEATURES_SQL,
    "dim_tracks": DIM_TRACKS_SQL,
    "dim_artists": DIM_ARTISTS_SQL,
    "fact_audio_features": FACT_AUDIO_FEATURES_SQL,
}


def _range_sql(c: str, lo, hi) -> str:
    conds = []
    if lo is not None:
        conds.append(f"{c} < {lo}")
    if hi is not None:
        conds.append(f"{c} > {hi}")
    return f"{c} IS NOT NULL AND ({' OR '.join(conds)})"


TEST_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM ({_SQL_MODELS[m]}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in UNIQUE_CHECKS)

TEST_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({_SQL_MODELS[m]})"
    for m, cols in NOT_NULL_CHECKS.items() for c in cols)

TEST_ACCEPTED_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {_range_sql(c, lo, hi)}) AS failures, "
    f"count(*) FILTER (WHERE {_range_sql(c, lo, hi)}) = 0 AS passed FROM ({_SQL_MODELS[m]})"
    for m, bounds in RANGE_CHECKS.items() for c, (lo, hi) in bounds.items())
