"""Recommendations learned from what listeners really play, instead of from taste profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.ordering import rank_score, top_per_group
from cadenza.operators import collab
from cadenza.operators.features import N_FEATURES
from cadenza.operators.recommend import DEFAULT_N, SCORE_DIGITS, unit_vector
from cadenza.operators.track_index import best_tracks, build_index
from cadenza.session import ensure_checkpoint_dir
from cadenza.sources.passes import PassStore

USER_FACTORS, ITEM_FACTORS = "user_id string, factors array<double>", "track_id string, factors array<double>"


def train_on_listening(heard: DataFrame, store: PassStore, n_components: int = collab.DEFAULT_COMPONENTS) -> str:
    """Factor the table of who heard what (user_id, track_id) and store listener and track factors: the model's name.

    Repeats change nothing. The store's commit record holds the training time. Fewer
    than two listeners or tracks are an error.
    """
    heard = heard.select("user_id", "track_id").distinct().checkpoint()
    users, tracks = heard.agg(F.count_distinct("user_id"), F.count_distinct("track_id")).first()
    k = min(n_components, min(users, tracks) - 1)
    if k < 1:
        raise collab.TooFewListeners(f"need at least two listeners and two tracks (got {users} and {tracks})")
    user_factors, item_factors, _ = collab.truncated_svd(heard.withColumn("score", F.lit(1.0)), k)
    name = store.new_pass()
    store.write(user_factors, "user_factors", name)
    store.write(item_factors, "item_factors", name)
    store.commit(name, k=k, listeners=users, tracks=tracks)
    return name


def recommend_unheard(heard: DataFrame, store: PassStore, name: str, n: int = DEFAULT_N) -> DataFrame:
    """Each listener's ``n`` best tracks that none of their lists holds: user_id, rank, track_id, score."""
    ensure_checkpoint_dir(heard.sparkSession)
    heard = heard.select("user_id", "track_id").distinct()
    known = heard.groupBy("user_id").agg((F.count("*") + n).cast("int").alias("k"))
    asked = store.read("user_factors", USER_FACTORS, name).join(known, "user_id").withColumnRenamed("factors", "query").checkpoint()
    found = best_tracks(build_index(store.read("item_factors", ITEM_FACTORS, name), "factors"), asked, "user_id")
    w = Window.partitionBy("user_id").orderBy(rank_score(F.col("score")).desc(), "track_id")
    return (found.join(heard, ["user_id", "track_id"], "left_anti").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("user_id", "rank", "track_id", F.round("score", SCORE_DIGITS).alias("score")))


def recommend_cold(heard: DataFrame, vectors: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """For each listener, ``n`` tracks that nobody has heard yet and that fit what the listener plays.

    A listener's taste is the mean content vector of the distinct tracks heard. Listeners
    without any track that has a vector get no rows.
    """
    ensure_checkpoint_dir(heard.sparkSession)
    heard = heard.select("user_id", "track_id").distinct().checkpoint()
    vectors = vectors.select("track_id", "vector")
    mean = F.array(*[F.avg(F.col("vector")[i]) for i in range(N_FEATURES)])
    tastes = heard.join(vectors, "track_id").groupBy("user_id").agg(mean.alias("taste"))
    asked = tastes.select("user_id", unit_vector(F.col("taste")).alias("query"), F.lit(n).alias("k")).checkpoint()
    cold = vectors.join(heard, "track_id", "left_anti").select("track_id", unit_vector(F.col("vector")).alias("vector"))
    found = best_tracks(build_index(cold, "vector"), asked, "user_id")
    ranked = top_per_group(found, ["user_id"], [rank_score(F.col("score")).desc(), F.col("track_id")], n)
    return ranked.select("user_id", "rank", "track_id", F.round(F.greatest("score", F.lit(0.0)), SCORE_DIGITS).alias("score"))
