"""Track feature vectors and the content model (z-scored vectors)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Audio features in vector order, then the genre indicator vocabulary, then
# the composite popularity.  ``latin`` and ``folk`` have no indicator and encode
# as all zeros.
AUDIO_VECTOR_FEATURES = ["danceability", "energy", "key", "loudness", "mode", "speechiness",
                         "acousticness", "instrumentalness", "liveness", "valence", "tempo"]
GENRE_VOCABULARY = ["pop", "rock", "hip-hop", "electronic", "jazz", "r-n-b", "country", "classical",
                    "other", "unknown"]
FEATURE_NAMES = (AUDIO_VECTOR_FEATURES + [f"genre_{g}" for g in GENRE_VOCABULARY]
                 + ["composite_popularity"])
N_FEATURES = len(FEATURE_NAMES)


def one_hot_genre(genre: Column, vocabulary=GENRE_VOCABULARY) -> list[Column]:
    """0/1 indicator per vocabulary entry."""
    return [(genre == F.lit(g)).cast("double") for g in vocabulary]


def feature_matrix(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """``(track_id, features array<double>)`` for tracks in both the fact and the dimension.

    Nulls become 0.  Both inputs hold one row per track, so the join is a plain
    equi-join on ``track_id`` that Spark may broadcast or sort-merge.
    """
    d = dim.select("track_id", "primary_genre", "composite_popularity")
    joined = fact.select("track_id", *AUDIO_VECTOR_FEATURES).join(d, "track_id", "inner")
    values = ([F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in AUDIO_VECTOR_FEATURES]
              + [F.coalesce(x, F.lit(0.0)) for x in one_hot_genre(F.col("primary_genre"))]
              + [F.coalesce(F.col("composite_popularity"), F.lit(0.0))])
    return joined.select("track_id", F.array(*values).alias("features"))


def column_stats(vectors: DataFrame, column: str = "features", dim: int = N_FEATURES) -> DataFrame:
    """One row: arrays of mean, population deviation, min and max per position.

    A single partial/final aggregate; only ``4 * dim`` numbers leave the tasks.
    """
    v = F.col(column)
    return vectors.agg(
        F.array(*[F.avg(v[i]) for i in range(dim)]).alias("mean"),
        F.array(*[F.stddev_pop(v[i]) for i in range(dim)]).alias("std"),
        F.array(*[F.min(v[i]) for i in range(dim)]).alias("min"),
        F.array(*[F.max(v[i]) for i in range(dim)]).alias("max"),
        F.count(F.lit(1)).alias("rows"),
    )


def standardize(vectors: DataFrame, stats: DataFrame, column: str = "features",
                out: str = "vector") -> DataFrame:
    """Z-score each position with the population deviation; constant positions become 0.

    The statistics enter as one scalar subquery (a struct of four arrays), so
    the plan stays lazy and the statistics are computed once.
    """
    s = stats.select(F.struct("mean", "std", "min", "max").alias("s")).scalar()
    st = F.col("_stats")
    scaled = F.transform(F.col(column), lambda x, i: F.when(
        st.getField("min")[i] == st.getField("max")[i], F.lit(0.0)
    ).otherwise((x - st.getField("mean")[i]) / st.getField("std")[i]))
    return vectors.withColumn("_stats", s).select("track_id", scaled.alias(out))


def content_vectors(fm: DataFrame) -> DataFrame:
    return standardize(fm, column_stats(fm))


def _feature_matrix_sql() -> str:
    from cadenza.operators.gold import DIM_TRACKS_SQL, FACT_AUDIO_FEATURES_SQL
    parts = ([f"coalesce(CAST(f.{c} AS DOUBLE), 0.0)" for c in AUDIO_VECTOR_FEATURES]
             + [f"coalesce(CAST(d.primary_genre = '{g}' AS DOUBLE), 0.0)" for g in GENRE_VOCABULARY]
             + ["coalesce(d.composite_popularity, 0.0)"])
    return (f"SELECT f.track_id, [{', '.join(parts)}] AS features "
            f"FROM ({FACT_AUDIO_FEATURES_SQL}) f JOIN ({DIM_TRACKS_SQL}) d USING (track_id)")


FEATURE_MATRIX_SQL = _feature_matrix_sql()


def _content_vectors_sql() -> str:
    cols = ", ".join(f"features[{i + 1}] AS x{i}" for i in range(N_FEATURES))
    stats = ", ".join(f"avg(x{i}) AS m{i}, stddev_pop(x{i}) AS s{i}, min(x{i}) AS lo{i}, max(x{i}) AS hi{i}"
                      for i in range(N_FEATURES))
    vec = ", ".join(f"CASE WHEN lo{i} = hi{i} THEN 0.0 ELSE (x{i} - m{i}) / s{i} END" for i in range(N_FEATURES))
    return (f"WITH fm AS (SELECT track_id, {cols} FROM ({FEATURE_MATRIX_SQL})), "
            f"st AS (SELECT {stats} FROM fm) SELECT track_id, [{vec}] AS vector FROM fm, st")


CONTENT_VECTORS_SQL = _content_vectors_sql()
