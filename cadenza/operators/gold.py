"""Silver to gold: staging renames, the track and artist dimensions and the
audio-feature fact table, plus the catalog reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.genres import NO_ARTIST
from cadenza.operators.cleaning import (CLEAN_ARTISTS_SQL, CLEAN_AUDIO_FEATURES_SQL,
                                        CLEAN_TRACKS_SQL)

# Weights of the composite popularity score.
TRACK_POPULARITY_WEIGHT = 0.6
ARTIST_POPULARITY_WEIGHT = 0.4

FACT_COLUMNS = ["track_id", "primary_artist_id", "album_id", "danceability", "energy", "valence",
                "tempo", "key", "loudness", "time_signature", "speechiness", "acousticness",
                "instrumentalness", "liveness", "mode", "duration_ms"]
DIM_TRACK_COLUMNS = ["track_id", "name", "track_popularity", "duration_ms", "explicit",
                     "primary_artist_id", "primary_artist_name", "album_id", "album_name",
                     "release_date", "primary_genre", "composite_popularity"]
DIM_ARTIST_COLUMNS = ["artist_id", "artist_name", "popularity", "followers", "genres", "primary_genre"]


def staging_tracks(tracks: DataFrame) -> DataFrame:
    """Silver tracks with ``popularity`` renamed ``track_popularity`` (as integer)."""
    return tracks.withColumnRenamed("popularity", "track_popularity").withColumn(
        "track_popularity", F.col("track_popularity").cast("int"))


def staging_artists(artists: DataFrame) -> DataFrame:
    """Silver artists with ``artist_name`` and ``artist_popularity``."""
    return artists.select("artist_id", F.col("name").alias("artist_name"),
                          F.col("popularity").cast("int").alias("artist_popularity"),
                          "followers", "genres", "primary_genre")


def composite_popularity(track_pop, artist_pop):
    """``clip(0.6 * track / 100 + 0.4 * artist / 100, 0, 1)``, unrounded."""
    score = (F.lit(TRACK_POPULARITY_WEIGHT) * track_pop / F.lit(100.0)
             + F.lit(ARTIST_POPULARITY_WEIGHT) * artist_pop / F.lit(100.0))
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), score))


def dim_tracks(tracks: DataFrame, artists: DataFrame | None) -> DataFrame:
    """Gold track dimension.

    Tracks are left-joined to their primary artist for the genre category and
    artist popularity.  A missing artist popularity is imputed with the exact
    median over the joined *track rows* (so an artist counts once per track),
    computed as a scalar subquery: one partial aggregate per task holding a count
    per distinct popularity value, merged into a single number.
    """
    st = staging_tracks(tracks)
    if artists is None:
        joined = st.withColumn("artist_popularity", F.lit(None).cast("int")).withColumn(
            "artist_genre", F.lit(None).cast("string"))
    else:
        a = artists.select(F.col("artist_id"), F.col("popularity").cast("int").alias("artist_popularity"),
                           F.col("primary_genre").alias("artist_genre"))
        joined = st.join(a, st["primary_artist_id"] == a["artist_id"], "left").drop("artist_id")
    median = joined.agg(F.coalesce(F.percentile(F.col("artist_popularity"), F.lit(0.5)),
                                   F.lit(0.0)).alias("m")).scalar()
    return joined.select(
        *DIM_TRACK_COLUMNS[:10],
        F.coalesce(F.col("artist_genre"), F.lit(NO_ARTIST)).alias("primary_genre"),
        composite_popularity(F.coalesce(F.col("track_popularity"), F.lit(0)).cast("double"),
                             F.coalesce(F.col("artist_popularity").cast("double"), median)
                             ).alias("composite_popularity"),
    )


DIM_TRACKS_SQL = f"""
WITH t AS ({CLEAN_TRACKS_SQL}), a AS ({CLEAN_ARTISTS_SQL}),
joined AS (
  SELECT t.*, a.popularity AS artist_popularity, a.primary_genre AS artist_genre
  FROM t LEFT JOIN a ON t.primary_artist_id = a.artist_id
),
m AS (SELECT coalesce(quantile_cont(artist_popularity, 0.5), 0.0) AS m FROM joined)
SELECT track_id, name, popularity AS track_popularity, duration_ms, explicit, primary_artist_id,
       primary_artist_name, album_id, album_name, release_date,
       coalesce(artist_genre, 'unknown') AS primary_genre,
       least(1.0::DOUBLE, greatest(0.0::DOUBLE,
         0.6::DOUBLE * coalesce(popularity, 0)::DOUBLE / 100.0::DOUBLE
         + 0.4::DOUBLE * coalesce(artist_popularity::DOUBLE, m.m) / 100.0::DOUBLE)) AS composite_popularity
FROM joined, m
"""


def dim_artists(artists: DataFrame) -> DataFrame:
    """Gold artist dimension: a six-column projection of silver artists."""
    return artists.select("artist_id", F.col("name").alias("artist_name"), "popularity", "followers",
                          "genres", "primary_genre")


DIM_ARTISTS_SQL = f"""
SELECT artist_id, name AS artist_name, popularity, followers, genres, primary_genre
FROM ({CLEAN_ARTISTS_SQL})
"""


def fact_user_top_tracks(track_records: DataFrame, tracks: DataFrame) -> DataFrame:
    """Gold fact table of listeners' top tracks: one row per track in each landed top list, at its best rank.

    Tracks that silver does not hold drop out. Lists of different runs stay apart.
    """
    lists = (track_records.where((F.col("data_type") == "user_top_tracks") & F.col("time_range").isin("short_term", "medium_term"))
             .groupBy("user_id", "batch_id", "time_range", F.col("id").alias("track_id")).agg(F.min("list_rank").alias("list_rank")))
    return lists.join(tracks.select("track_id", "primary_artist_id"), "track_id").select(
        "user_id", "batch_id", "time_range", "track_id", "list_rank", "primary_artist_id")


FACT_USER_TOP_TRACKS_SQL = f"""
SELECT user_id, batch_id, time_range, id AS track_id, min(list_rank) AS list_rank, any_value(t.primary_artist_id) AS primary_artist_id
FROM track_records JOIN ({CLEAN_TRACKS_SQL}) t ON id = t.track_id
WHERE data_type = 'user_top_tracks' AND time_range IN ('short_term', 'medium_term') GROUP BY ALL
"""


def fact_audio_features(features: DataFrame, tracks: DataFrame | None, how: str = "inner") -> DataFrame:
    """Audio features with the track's artist and album keys.

    ``how='inner'`` keeps tracks that have both (the current form); ``how='left'``
    keeps every feature row with null keys for orphans (the legacy form).  Silver
    tracks hold one row per ``track_id``, so their key triples are already
    distinct and no extra aggregation is needed before the join.
    """
    feats = features.select([c for c in features.columns])
    if tracks is None:
        if how == "inner":
            return feats.limit(0).select(
                "track_id", F.lit(None).cast("string").alias("primary_artist_id"),
                F.lit(None).cast("string").alias("album_id"), *FACT_COLUMNS[3:])
        keyed = feats.withColumn("primary_artist_id", F.lit(None).cast("string")).withColumn(
            "album_id", F.lit(None).cast("string"))
        return keyed.select(*FACT_COLUMNS)
    keys = tracks.select("track_id", "primary_artist_id", "album_id")
    return feats.join(keys, "track_id", how).select(*FACT_COLUMNS)


FACT_AUDIO_FEATURES_SQL = f"""
SELECT f.track_id, k.primary_artist_id, k.album_id, danceability, energy, valence, tempo, key, loudness,
       time_signature, speechiness, acousticness, instrumentalness, liveness, mode, f.duration_ms
FROM ({CLEAN_AUDIO_FEATURES_SQL}) f
JOIN (SELECT DISTINCT track_id, primary_artist_id, album_id FROM ({CLEAN_TRACKS_SQL})) k USING (track_id)
"""

FACT_AUDIO_FEATURES_LEFT_SQL = f"""
SELECT f.track_id, k.primary_artist_id, k.album_id, danceability, energy, valence, tempo, key, loudness,
       time_signature, speechiness, acousticness, instrumentalness, liveness, mode, f.duration_ms
FROM ({CLEAN_AUDIO_FEATURES_SQL}) f
LEFT JOIN (SELECT DISTINCT ON (track_id) track_id, primary_artist_id, album_id FROM ({CLEAN_TRACKS_SQL})) k
USING (track_id)
"""


def _genre_ranked(dim: DataFrame, with_mean: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("tracks")]
    if with_mean:
        aggs.append(F.avg("composite_popularity").alias("mean_popularity"))
    per_genre = dim.groupBy("primary_genre").agg(*aggs)
    # The ranking window runs over one row per genre (a dozen categories).
    w = Window.orderBy(F.col("tracks").desc(), F.col("primary_genre").asc())
    return per_genre.withColumn("rank", F.row_number().over(w))


def genre_popularity(dim: DataFrame) -> DataFrame:
    """Track count and mean composite popularity per genre, most tracks first."""
    return _genre_ranked(dim, True).select("primary_genre", "tracks", "mean_popularity", "rank")


GENRE_POPULARITY_SQL = f"""
SELECT primary_genre, count(*) AS tracks, avg(composite_popularity) AS mean_popularity,
       CAST(row_number() OVER (ORDER BY count(*) DESC, primary_genre) AS INTEGER) AS rank
FROM ({DIM_TRACKS_SQL}) GROUP BY primary_genre
"""


def genre_counts(dim: DataFrame, top: int | None = None) -> DataFrame:
    """Gold tracks per genre, most first; ``top`` keeps only the first ranks."""
    out = _genre_ranked(dim, False).select("primary_genre", "tracks", "rank")
    return out.where(F.col("rank") <= top) if top else out


GENRE_COUNTS_SQL = f"""
SELECT primary_genre, count(*) AS tracks,
       CAST(row_number() OVER (ORDER BY count(*) DESC, primary_genre) AS INTEGER) AS rank
FROM ({DIM_TRACKS_SQL}) GROUP BY primary_genre
"""


GENRE_COUNTS_TOP5_SQL = f"SELECT * FROM ({GENRE_COUNTS_SQL}) WHERE rank <= 5"


def catalog_totals(dim_tracks_df: DataFrame, dim_artists_df: DataFrame) -> DataFrame:
    """Row counts of the two dimensions."""
    return (dim_tracks_df.agg(F.count(F.lit(1)).alias("total")).select(F.lit("tracks").alias("entity"), "total")
            .unionByName(dim_artists_df.agg(F.count(F.lit(1)).alias("total"))
                         .select(F.lit("artists").alias("entity"), "total")))


CATALOG_TOTALS_SQL = f"""
SELECT 'tracks' AS entity, count(*) AS total FROM ({CLEAN_TRACKS_SQL})
UNION ALL SELECT 'artists', count(*) FROM ({CLEAN_ARTISTS_SQL})
"""
