"""Catalog reports and lookups: histograms, freshness, lookups, approximate
statistics and the model's listener list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ordering import global_positions
from cadenza.session import ensure_checkpoint_dir

HISTOGRAM_FEATURES = ["danceability", "energy", "valence", "tempo", "key", "loudness", "time_signature",
                      "speechiness", "acousticness", "instrumentalness", "liveness"]
HISTOGRAM_BINS = 10
STALE_AFTER_HOURS = 24.0
# Relative standard error of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10000


def _long_features(fact: DataFrame, names: list[str]) -> DataFrame:
    """``(feature, value)`` rows of the named columns, nulls dropped (one scan, no shuffle)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names])
    return fact.select(F.explode(pairs).alias("p")).select("p.feature", "p.value").where(F.col("value").isNotNull())


def feature_histogram(fact: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts per (feature, equal-width bin) over [0, 1]; 1.0 falls in the last bin."""
    long = _long_features(fact, HISTOGRAM_FEATURES)
    b = F.least(F.floor(F.col("value") * bins) + 1, F.lit(bins)).cast("int")
    return (long.groupBy("feature", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("tracks")))


FEATURE_HISTOGRAM_SQL_TEMPLATE = """
SELECT feature, CAST(least(floor(value * 10) + 1, 10) AS INTEGER) AS bin, count(*) AS tracks
FROM (UNPIVOT (SELECT {cols} FROM ({fact})) ON {cols} INTO NAME feature VALUE value)
WHERE value IS NOT NULL GROUP BY ALL
"""


def approx_feature_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and exact non-null count per feature, in one aggregate pass."""
    aggs = []
    for c in HISTOGRAM_FEATURES:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q_{c}"))
        aggs.append(F.count(F.col(c)).alias(f"n_{c}"))
    one = fact.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"q_{c}").alias("q"), F.col(f"n_{c}").alias("count"))
                     for c in HISTOGRAM_FEATURES])
    return (one.select(F.explode(rows).alias("r"))
            .select("r.feature", F.col("r.q")[0].alias("p25"), F.col("r.q")[1].alias("p50"),
                    F.col("r.q")[2].alias("p75"), F.col("r.count").cast("bigint").alias("count")))


def approx_distinct_tracks_per_genre(track_records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct searched tracks and exact hits per seed genre.

    The sketch aggregates partially in every task, so a genre holding a large
    share of the rows costs one small sketch per task, not a shuffle of its ids.
    """
    hits = track_records.where((F.col("data_type") == "search_results")
                               & F.col("id").isNotNull() & (F.col("id") != ""))
    return hits.groupBy("seed_genre").agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("tracks"),
        F.count(F.lit(1)).alias("hits"))


def data_freshness(sources: list[tuple[DataFrame, object]], at: dt.datetime) -> DataFrame:
    """Latest landing time and age per data type at time ``at``.

    ``sources`` pairs each landed table with its data-type column or a fixed
    name.  Each table is reduced to one row per type before the union.
    """
    parts = None
    for df, kind in sources:
        type_col = F.col(kind) if isinstance(kind, str) and kind in df.columns else F.lit(kind)
        part = df.groupBy(type_col.alias("data_type")).agg(F.max("fetched_at").alias("latest_at"))
        parts = part if parts is None else parts.unionByName(part)
    latest = parts.groupBy("data_type").agg(F.max("latest_at").alias("latest_at"))
    age = (F.lit(at).cast("timestamp").cast("double") - F.col("latest_at").cast("double")) / F.lit(3600.0)
    return (latest.where(F.col("data_type").isNotNull())
            .select("data_type", "latest_at", age.alias("age_hours"))
            .withColumn("stale", F.col("age_hours") > F.lit(STALE_AFTER_HOURS)))


def followed_artist_ids(artist_records: DataFrame) -> DataFrame:
    return (artist_records.where((F.col("data_type") == "followed_artists") & F.col("id").isNotNull()
                                 & (F.col("id") != ""))
            .select(F.col("id").alias("artist_id")).distinct())


def artist_detail(ids: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """Gold artist rows for the requested ids (a semi-join)."""
    return dim_artists.join(ids, "artist_id", "left_semi")


def artists_not_found(ids: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """Requested ids with no gold artist row (an anti-join)."""
    return ids.join(dim_artists.select("artist_id"), "artist_id", "left_anti")


def model_users(tastes_or_factors: DataFrame) -> DataFrame:
    """Listeners known to the model, with their 1-based sorted position."""
    ensure_checkpoint_dir(tastes_or_factors.sparkSession)
    users = tastes_or_factors.select("user_id").distinct()
    return global_positions(users, "user_id").select("user_id", "position")


MODEL_USERS_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS position
FROM (SELECT DISTINCT user_id FROM taste_weights)
"""

ARTIST_DETAIL_SQL_TEMPLATE = """
SELECT * FROM ({dim}) WHERE artist_id IN (
  SELECT id FROM artist_records WHERE data_type = 'followed_artists' AND id IS NOT NULL AND id <> '')
"""

DATA_FRESHNESS_SQL_TEMPLATE = """
WITH l AS (
  SELECT data_type, fetched_at FROM track_records
  UNION ALL SELECT data_type, fetched_at FROM artist_records
  UNION ALL SELECT 'audio_features', fetched_at FROM feature_records
  UNION ALL SELECT 'provider_lookup', fetched_at FROM provider_matches
  UNION ALL SELECT 'provider_features', fetched_at FROM provider_features
  UNION ALL SELECT 'user_profile', fetched_at FROM listener_profiles)
SELECT data_type, max(fetched_at) AS latest_at,
       (epoch_us(TIMESTAMPTZ '{at}') - epoch_us(max(fetched_at))) / 3600000000.0 AS age_hours,
       (epoch_us(TIMESTAMPTZ '{at}') - epoch_us(max(fetched_at))) / 3600000000.0 > 24 AS stale
FROM l WHERE data_type IS NOT NULL GROUP BY data_type
"""


def _duckdb_sql():
    from cadenza.operators.gold import DIM_ARTISTS_SQL, FACT_AUDIO_FEATURES_SQL
    hist = FEATURE_HISTOGRAM_SQL_TEMPLATE.format(cols=", ".join(HISTOGRAM_FEATURES), fact=FACT_AUDIO_FEATURES_SQL)
    return hist, ARTIST_DETAIL_SQL_TEMPLATE.format(dim=DIM_ARTISTS_SQL)


FEATURE_HISTOGRAM_SQL, ARTIST_DETAIL_SQL = _duckdb_sql()


def _not_found_sql():
    from cadenza.operators.gold import DIM_ARTISTS_SQL
    return ("SELECT DISTINCT id AS artist_id FROM artist_records WHERE data_type = 'followed_artists' "
            f"AND id IS NOT NULL AND id <> '' AND id NOT IN (SELECT artist_id FROM ({DIM_ARTISTS_SQL}))")


ARTISTS_NOT_FOUND_SQL = _not_found_sql()
# Freshness at the default report time used by the named query.
DATA_FRESHNESS_SQL = DATA_FRESHNESS_SQL_TEMPLATE.format(at="2026-09-01 00:00:00+00")


TRACK_KEY_COLUMNS = ["track_id", "primary_artist_id", "album_id"]


def track_detail(ids: DataFrame, dim_tracks: DataFrame, fact: DataFrame) -> DataFrame:
    """Track rows for the requested ids with a nested ``audio_features`` struct.

    The struct omits the key columns and is null when the track has no features.
    """
    feats = [c for c in fact.columns if c not in TRACK_KEY_COLUMNS]
    f = fact.select("track_id", F.struct(*feats).alias("audio_features"), F.lit(True).alias("_has"))
    rows = dim_tracks.join(ids, "track_id", "left_semi").join(f, "track_id", "left")
    return rows.select(*dim_tracks.columns, F.when(F.col("_has"), F.col("audio_features")).alias("audio_features"))


def tracks_not_found(ids: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    return ids.join(dim_tracks.select("track_id"), "track_id", "left_anti")


def latest_profiles(listener_profiles: DataFrame) -> DataFrame:
    """The most recently fetched profile of each listener (ties: latest landed file and position)."""
    from cadenza.functions.ordering import first_per_key
    latest = first_per_key(listener_profiles.where(F.col("id").isNotNull()), ["id"],
                           [F.col("fetched_at").desc(), F.col("file_path").desc(), F.col("pos").desc()])
    return latest.select(F.col("id").alias("user_id"), "display_name", "country", "product",
                         F.col("followers.total").alias("followers"), "fetched_at")


LATEST_PROFILES_SQL = """
SELECT id AS user_id, display_name, country, product, followers.total AS followers, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, file_path DESC, pos DESC) AS rn
  FROM listener_profiles WHERE id IS NOT NULL) WHERE rn = 1
"""


def request_rejections(prepared: DataFrame, requests: DataFrame) -> DataFrame:
    """Refused recommendation requests per reason and request day."""
    days = requests.select("request_id", F.to_date("requested_at").alias("day"))
    return (prepared.where(~F.col("accepted")).join(days, "request_id")
            .groupBy("reason", "day").agg(F.count(F.lit(1)).alias("requests")))
