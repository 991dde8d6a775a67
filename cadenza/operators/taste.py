"""What listeners' top lists and followed artists tell: genre trends and related artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.ordering import rank_score, top_per_group
from cadenza.operators.cleaning import CLEAN_ARTISTS_SQL
from cadenza.operators.gold import DIM_TRACKS_SQL
from cadenza.session import ensure_checkpoint_dir


def listening_trends(track_records: DataFrame, dim: DataFrame) -> DataFrame:
    """Per month and genre, its share of the tracks in listeners' short-term top lists, and the change in it.

    A listener's track counts once a month, however many lists hold it. The change is
    against the latest earlier month with any lists; a genre missing there had a share of 0.
    """
    month = F.trunc(F.to_date("fetched_at"), "month").alias("month")
    liked = (track_records.where("data_type = 'user_top_tracks' AND time_range = 'short_term'")
             .select(month, "user_id", F.col("id").alias("track_id")).distinct())
    # One row per listener, month and genre is enough to count both.
    heard = (liked.join(dim.select("track_id", "primary_genre"), "track_id")
             .groupBy("month", "primary_genre", "user_id").agg(F.count("*").alias("n")))
    genres = heard.groupBy("month", "primary_genre").agg(F.sum("n").alias("favourites"), F.count("*").alias("listeners"))
    shares = genres.withColumn("share", F.col("favourites") / F.sum("favourites").over(Window.partitionBy("month")))
    months = shares.select("month").distinct().withColumn("_before", F.lag("month").over(Window.orderBy("month")))
    before = shares.select(F.col("month").alias("_before"), "primary_genre", F.col("share").alias("_share"))
    change = F.when(F.col("_before").isNotNull(), F.col("share") - F.coalesce("_share", F.lit(0.0)))
    return shares.join(months, "month").join(before, ["_before", "primary_genre"], "left").select(
        "month", "primary_genre", "favourites", "listeners", "share", change.alias("share_change"))


LISTENING_TRENDS_SQL = f"""
WITH f AS (
  SELECT DISTINCT date_trunc('month', fetched_at)::DATE AS month, user_id, id, primary_genre
  FROM track_records JOIN ({DIM_TRACKS_SQL}) d ON id = d.track_id WHERE data_type = 'user_top_tracks' AND time_range = 'short_term'),
g AS (SELECT month, primary_genre, count(*) AS favourites, count(DISTINCT user_id) AS listeners FROM f GROUP BY ALL),
s AS (SELECT *, favourites / sum(favourites) OVER (PARTITION BY month) AS share FROM g)
SELECT month, primary_genre, favourites, listeners, share,
       CASE WHEN month > (SELECT min(month) FROM s) THEN share - coalesce((
         SELECT p.share FROM s p WHERE p.primary_genre = s.primary_genre AND p.month = (SELECT max(q.month) FROM s q WHERE q.month < s.month)), 0) END AS share_change
FROM s
"""


def related_artists(artist_records: DataFrame, artists: DataFrame, min_shared: int = 2, n: int = 10) -> DataFrame:
    """Per artist, the ``n`` artists whose listeners are most alike: artist_id, rank, related_id, shared_fans, similarity.

    Similarity is the cosine between two artists' sets of fans, that is, of listeners with the
    artist in a top list or among those they follow. Two artists need ``min_shared``
    common fans. Artists with fewer fans, and listeners of one artist, can't add anything and go
    first; each pair is counted in one direction, partly before the shuffle. Pairs are many, so
    they go by numbers in the order of the artists' ids.
    """
    ensure_checkpoint_dir(artist_records.sparkSession)
    fans = (artist_records.where(F.col("data_type").isin("user_top_artists", "followed_artists"))
            .select("user_id", F.col("id").alias("artist_id")).distinct()
            .join(artists.select("artist_id"), "artist_id", "left_semi"))
    sizes = fans.groupBy("artist_id").agg(F.count("*").cast("int").alias("fans")).where(F.col("fans") >= min_shared)
    # Stored, since both artists of a pair must get their ids back from the same numbers.
    ids = sizes.orderBy("artist_id").withColumn("artist", F.monotonically_increasing_id()).checkpoint()
    one = fans.join(ids, "artist_id").select("user_id", "artist", "fans")
    other = one.select("user_id", F.col("artist").alias("related"), F.col("fans").alias("_fans"))
    pairs = (one.join(other, "user_id").where("artist < related").groupBy("artist", "related", "fans", "_fans")
             .agg(F.count("*").alias("shared_fans")).where(F.col("shared_fans") >= min_shared)
             .withColumn("similarity", F.col("shared_fans") / F.sqrt(F.col("fans").cast("long") * F.col("_fans"))))
    ways = F.explode(F.array(F.struct("artist", "related"), F.struct(F.col("related").alias("artist"), F.col("artist").alias("related"))))
    both = pairs.select(ways.alias("way"), "shared_fans", "similarity").select("way.*", "shared_fans", "similarity")
    order = [rank_score(F.col("similarity")).desc(), F.col("shared_fans").desc(), F.col("related")]
    names = ids.select(F.col("artist").alias("related"), F.col("artist_id").alias("related_id"))
    return (top_per_group(both, ["artist"], order, n).join(ids.select("artist", "artist_id"), "artist").join(names, "related")
            .select("artist_id", "rank", "related_id", "shared_fans", "similarity"))


RELATED_ARTISTS_SQL = f"""
WITH f AS (
  SELECT DISTINCT user_id, id FROM artist_records WHERE data_type IN ('user_top_artists', 'followed_artists')
  AND id IN (SELECT artist_id FROM ({CLEAN_ARTISTS_SQL}))),
n AS (SELECT id, count(*) AS fans FROM f GROUP BY id),
p AS (SELECT a.id AS artist_id, b.id AS related_id, count(*) AS shared_fans FROM f a JOIN f b ON a.user_id = b.user_id AND a.id <> b.id
      GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, shared_fans / sqrt(x.fans * y.fans) AS similarity FROM p JOIN n x ON x.id = artist_id JOIN n y ON y.id = related_id)
SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY round(similarity, 9) DESC, shared_fans DESC, related_id) AS INTEGER) AS rank,
       related_id, shared_fans, similarity FROM s QUALIFY rank <= 10
"""
