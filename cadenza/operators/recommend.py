"""Hybrid recommendations for a whole table of requests in one job.

Content signal: cosine similarity between the mean content vector of the
liked tracks and every track.  Collaborative signal: the reconstructed
listener affinity, min-max scaled over all tracks.  Both are exact top-k
searches over an index that leaves out groups of tracks which cannot matter
(see ``track_index``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.ordering import rank_score
from cadenza.operators.track_index import best_tracks, build_index, score_ranges

DEFAULT_N = 10
MAX_N = 100
DEFAULT_COLLAB_WEIGHT = 0.7
MAX_LIKED = 5
POOL_FACTOR = 3
SCORE_DIGITS = 4
# A liked-track list: comma-separated ids of 22 letters or digits (or empty).
LIKED_PATTERN = r"^([a-zA-Z0-9]{22}(,[a-zA-Z0-9]{22})*)?\z"


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Validate and normalize requests; rejected rows carry the first failing reason."""
    liked = F.col("liked")
    reason = (F.when(F.col("user_id").isNull(), F.lit("bad_user"))
              .when(liked.isNotNull() & ~liked.rlike(LIKED_PATTERN), F.lit("bad_liked"))
              .when(F.col("n").isNotNull() & ((F.col("n") < 1) | (F.col("n") > MAX_N)), F.lit("bad_n")))
    ids = F.when(liked.isNull() | (liked == ""), F.array().cast("array<string>")).otherwise(
        F.slice(F.transform(F.split(liked, ","), lambda s: F.trim(s)), 1, MAX_LIKED))
    w = F.col("collab_weight")
    weight = (F.when(w.isNull() | F.isnan(w), F.lit(DEFAULT_COLLAB_WEIGHT))
              .when(w < 0, F.lit(0.0)).when(w > 1, F.lit(1.0)).otherwise(w))
    return (requests.withColumn("reason", reason)
            .select("request_id", "user_id",
                    F.when(F.col("reason").isNull(), ids).alias("liked_ids"),
                    F.coalesce(F.col("n"), F.lit(DEFAULT_N)).cast("int").alias("n"),
                    weight.alias("weight"),
                    F.col("reason").isNull().alias("accepted"),
                    "reason"))


def seed_centroids(accepted: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """Mean content vector of each request's liked tracks known to the model."""
    liked = accepted.select("request_id", F.explode("liked_ids").alias("track_id"))
    known = liked.join(vectors.select("track_id", "vector"), "track_id", "inner")
    return known.groupBy("request_id").agg(
        F.array(*[F.avg(F.col("vector")[i]) for i in range(dim)]).alias("centroid"),
        F.count(F.lit(1)).cast("int").alias("seeds"))


def unit_vector(vector: Column) -> Column:
    """The vector with length one; a zero vector stays as it is, so its cosine with anything is 0."""
    # The length is known before the vector is divided; as an expression of its own, each element would work it out again.
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x, lambda total: F.when(
        total > 0, F.transform(vector, lambda x: x / F.sqrt(total))).otherwise(vector))


def content_scores(prepared: DataFrame, centroids: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per request, the top ``min(3n + len(liked), tracks)`` tracks by cosine, minus liked tracks.

    Ranking uses the cosine rounded to nine places, then ``track_id``; the score
    is ``max(0, cosine)``.
    """
    req = (centroids.join(prepared.select("request_id", "n", "liked_ids"), "request_id")
           .withColumn("k", (F.lit(POOL_FACTOR) * F.col("n") + F.size("liked_ids")).cast("int")).checkpoint())
    index = build_index(vectors.select("track_id", unit_vector(F.col("vector")).alias("vector")), "vector")
    cands = best_tracks(index, req.select("request_id", unit_vector(F.col("centroid")).alias("query"), "k"), "request_id"
                        ).withColumnRenamed("score", "cosine")
    w = Window.partitionBy("request_id").orderBy(rank_score(F.col("cosine")).desc(), F.col("track_id"))
    ranked = (cands.join(req.select("request_id", "k", "liked_ids"), "request_id")
              .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.col("k")))
    return (ranked.where(~F.array_contains(F.col("liked_ids"), F.col("track_id")))
            .select("request_id", "track_id", F.greatest(F.col("cosine"), F.lit(0.0)).alias("content_score")))


# --- collaborative pool ------------------------------------------------------------------

def top_collab(wanted: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Per listener in ``wanted (user_id, k)``, its top ``k`` tracks by scaled affinity.

    The first search finds each listener's least and highest affinity over all tracks,
    the second the best tracks. A last component, 1 for every track, holds the shift, so
    that scores come out scaled.  Returns ``(user_id, track_id, cf, rank)``.
    """
    users = wanted.join(user_factors, "user_id", "inner").checkpoint()
    index = build_index(item_factors.select("track_id", F.concat("factors", F.array(F.lit(1.0))).alias("factors")), "factors")
    ranges = score_ranges(index, users.select("user_id", F.concat("factors", F.array(F.lit(0.0))).alias("query")), "user_id")
    scale = F.when(F.col("hi") > F.col("lo"), 1 / (F.col("hi") - F.col("lo"))).otherwise(0.0)
    scaled = users.join(ranges, "user_id").withColumn("_scale", scale).select(
        "user_id", "k", F.concat(F.transform("factors", lambda x: x * F.col("_scale")), F.array(-F.col("lo") * F.col("_scale"))).alias("query"))
    cands = best_tracks(index, scaled, "user_id").withColumnRenamed("score", "cf")
    w = Window.partitionBy("user_id").orderBy(rank_score(F.col("cf")).desc(), F.col("track_id"))
    return (cands.join(users.select("user_id", "k"), "user_id")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("k"))
            .select("user_id", "track_id", "cf", "rank"))


def collab_scores(prepared: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Per accepted request of a known listener, the top ``3n`` tracks by scaled affinity."""
    acc = prepared.where("accepted").select("request_id", "user_id",
                                            (F.lit(POOL_FACTOR) * F.col("n")).alias("pool"))
    wanted = acc.groupBy("user_id").agg(F.max("pool").cast("int").alias("k"))
    top = top_collab(wanted, user_factors, item_factors)
    return (acc.join(top, "user_id").where(F.col("rank") <= F.col("pool"))
            .select("request_id", "track_id", F.col("cf").alias("cf_score")))


def candidates(prepared: DataFrame, content: DataFrame, collab: DataFrame) -> DataFrame:
    """Both pools of each request blended: request_id, n, track_id, score, reason and place (1 is best)."""
    acc = prepared.where("accepted").select("request_id", "n", "weight")
    # Windows over one request's pool, so that the searches behind both pools run once.
    pool = Window.partitionBy("request_id")
    pools = content.join(collab, ["request_id", "track_id"], "full").withColumns({
        "has_content": F.bool_or(F.col("content_score").isNotNull()).over(pool),
        "has_collab": F.bool_or(F.col("cf_score").isNotNull()).over(pool)})
    both = F.col("has_content") & F.col("has_collab")
    score = (F.when(both, F.col("weight") * F.coalesce("cf_score", F.lit(0.0))
                    + (F.lit(1.0) - F.col("weight")) * F.coalesce("content_score", F.lit(0.0)))
             .when(F.col("has_content"), F.col("content_score"))
             .otherwise(F.col("cf_score")))
    reason = (F.when(both, F.lit("hybrid")).when(F.col("has_content"), F.lit("content_similarity"))
              .otherwise(F.lit("collaborative_filtering")))
    w = Window.partitionBy("request_id").orderBy(rank_score(F.col("score")).desc(), F.col("track_id"))
    return (pools.join(acc, "request_id").select("request_id", "n", "track_id", score.alias("score"), reason.alias("reason"))
            .withColumn("place", F.row_number().over(w)))


def blend(prepared: DataFrame, content: DataFrame, collab: DataFrame) -> DataFrame:
    """Blend both pools per request, rank, keep ``n`` and round the scores."""
    return candidates(prepared, content, collab).where(F.col("place") <= F.col("n")).select(
        "request_id", F.col("place").alias("rank"), "track_id", F.round("score", SCORE_DIGITS).alias("score"), "reason")


LEAST_GENRES = 4


def diversify(found: DataFrame, dim: DataFrame, genres: int = LEAST_GENRES) -> DataFrame:
    """Lists of ``n`` from ``candidates`` that span at least ``genres`` genres, if the list and its candidates allow.

    The best track of each genre competes for the first ``genres`` places; the best of
    what remains fills the list. A list that spans enough genres anyway stays as it is.
    """
    request = Window.partitionBy("request_id")
    in_genre = Window.partitionBy("request_id", "primary_genre").orderBy("place")
    rows = found.join(dim.select("track_id", "primary_genre"), "track_id", "left").withColumn("_first", F.row_number().over(in_genre) == 1)
    # Among the firsts of their genres, the place of each one.
    leader = F.sum(F.col("_first").cast("int")).over(request.orderBy("place"))
    rows = rows.withColumn("_seat", F.when(F.col("_first") & (leader <= F.least(F.lit(genres), F.col("n"))), 0).otherwise(1))
    chosen = rows.withColumn("_turn", F.row_number().over(request.orderBy("_seat", "place"))).where(F.col("_turn") <= F.col("n"))
    return chosen.select("request_id", F.row_number().over(request.orderBy("place")).alias("rank"), "track_id", "primary_genre",
                         F.round("score", SCORE_DIGITS).alias("score"), "reason")


def enrich(recs: DataFrame, prepared: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach track details and the per-request count; unmatched tracks stay."""
    d = dim.select("track_id", "name", "primary_artist_name", "primary_genre", "composite_popularity")
    count = F.count(F.lit(1)).over(Window.partitionBy("request_id")).cast("int")
    return (recs.withColumn("count", count).join(prepared.select("request_id", "user_id"), "request_id")
            .join(d, "track_id", "left")
            .select("request_id", "user_id", "rank", "track_id", "score", "reason", "name",
                    "primary_artist_name", "primary_genre", "composite_popularity", "count"))


def export_json(enriched: DataFrame) -> DataFrame:
    """One JSON document per request; null fields kept, NaN written as null."""
    item = F.struct(
        "rank", "track_id", F.when(~F.isnan("score"), F.col("score")).alias("score"), "reason", "name",
        "primary_artist_name", "primary_genre",
        F.when(~F.isnan("composite_popularity"), F.col("composite_popularity")).alias("composite_popularity"))
    per_request = enriched.groupBy("request_id").agg(
        F.first("user_id").alias("user_id"), F.first("count").alias("count"),
        F.array_sort(F.collect_list(item)).alias("items"))
    recs = F.transform("items", lambda s: s.dropFields("rank"))
    doc = F.struct("user_id", "count", recs.alias("recommendations"))
    return per_request.select("request_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def recommendation_metrics(enriched: DataFrame, prepared: DataFrame, held_out: DataFrame,
                           dim: DataFrame, vectors: DataFrame) -> DataFrame:
    """Precision at k against held-out likes, genre variety per list and vector coverage."""
    likes = held_out.select("user_id", "track_id").distinct()
    hits = (enriched.join(likes, ["user_id", "track_id"], "left_semi")
            .groupBy("request_id").agg(F.count(F.lit(1)).alias("hits")))
    per_request = (enriched.groupBy("request_id").agg(
        F.count_distinct("primary_genre").alias("genres"))
        .join(prepared.select("request_id", "n"), "request_id")
        .join(hits, "request_id", "left")
        .select("request_id", (F.coalesce("hits", F.lit(0)) / F.col("n")).alias("precision"), "genres"))
    quality = per_request.agg(F.avg("precision").alias("precision_at_k"),
                              F.avg("genres").cast("double").alias("mean_genres"),
                              F.count(F.lit(1)).alias("requests"))
    coverage = (dim.select("track_id").join(vectors.select("track_id", F.lit(1).alias("has")), "track_id", "left")
                .agg((F.count("has") / F.count(F.lit(1))).alias("vector_coverage")))
    none = F.lit(None).cast("double")
    # Two one-row aggregates meet in a final aggregate over two rows.
    rows = quality.select("precision_at_k", "mean_genres", none.alias("vector_coverage"), "requests").unionByName(
        coverage.select(none.alias("precision_at_k"), none.alias("mean_genres"), "vector_coverage",
                        F.lit(None).cast("bigint").alias("requests")))
    return rows.agg(F.max("precision_at_k").alias("precision_at_k"), F.max("mean_genres").alias("mean_genres"),
                    F.max("vector_coverage").alias("vector_coverage"),
                    F.max("requests").cast("bigint").alias("requests"))



def genre_coverage(enriched: DataFrame, dim: DataFrame) -> DataFrame:
    """Per primary genre: its share of all recommended items against its share of the catalog.

    ``lift`` is the ratio of the two shares (above 1: the genre is recommended
    more often than the catalog holds it).  Recommended tracks missing from the
    catalog count under a null genre, as do catalog tracks without one; genres
    on only one side get 0 on the other.  Both sides aggregate partially per
    task before one shuffle on the genre, and the totals enter as scalar
    subqueries, so no step gathers more than one row per genre.
    """
    none = F.lit(0).cast("bigint")
    counts = (enriched.select("primary_genre", F.lit(1).cast("bigint").alias("recommended"),
                              none.alias("catalog_tracks"))
              .unionByName(dim.select("primary_genre", none.alias("recommended"),
                                      F.lit(1).cast("bigint").alias("catalog_tracks")))
              .groupBy("primary_genre").agg(F.sum("recommended").alias("recommended"),
                                            F.sum("catalog_tracks").alias("catalog_tracks")))
    rec_total = enriched.agg(F.count(F.lit(1))).scalar()
    cat_total = dim.agg(F.count(F.lit(1))).scalar()
    rec_share = F.when(rec_total > 0, F.col("recommended") / rec_total)
    cat_share = F.when(cat_total > 0, F.col("catalog_tracks") / cat_total)
    return (counts.select("primary_genre", "recommended", rec_share.alias("recommended_share"),
                          "catalog_tracks", cat_share.alias("catalog_share"))
            .withColumn("lift", F.when(F.col("catalog_share") > 0,
                                       F.col("recommended_share") / F.col("catalog_share"))))


def compare_lists(lists: DataFrame, likes: DataFrame, dim: DataFrame, names: list[str], length: int = DEFAULT_N) -> DataFrame:
    """Judge recommenders on the same listeners, one row for each of ``names``.

    ``lists`` has recommender, user_id and track_id. precision_at_10 is the share of hits in
    a list of ``length``, recall_at_10 their share in the listener's distinct likes;
    mean_genres counts a list's genres, and coverage is the share of the catalog that
    appears in any list. Without listeners the measures are null.
    """
    likes = likes.select("user_id", "track_id").distinct()
    liked = likes.groupBy("user_id").agg(F.count("*").alias("_likes"))
    rows = (lists.join(likes.withColumn("_hit", F.lit(1)), ["user_id", "track_id"], "left")
            .join(dim.select("track_id", "primary_genre"), "track_id", "left"))
    each = rows.groupBy("recommender", "user_id").agg(F.count("_hit").alias("_hits"), F.count_distinct("primary_genre").alias("_genres"))
    measures = each.join(liked, "user_id").groupBy("recommender").agg(
        F.count("*").alias("listeners"), F.avg(F.col("_hits") / length).alias("precision_at_10"),
        F.avg(F.col("_hits") / F.col("_likes")).alias("recall_at_10"), F.avg("_genres").alias("mean_genres"))
    seen = lists.groupBy("recommender").agg(F.count_distinct("track_id").alias("_seen"))
    named = lists.sparkSession.createDataFrame([(n,) for n in names], "recommender string")
    return named.join(measures, "recommender", "left").join(seen, "recommender", "left").select(
        "recommender", F.coalesce("listeners", F.lit(0)).alias("listeners"), "precision_at_10", "recall_at_10", "mean_genres",
        (F.col("_seen") / dim.agg(F.count("*")).scalar()).alias("coverage"))


# --- nearest neighbours ------------------------------------------------------------------

def similar_tracks(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Exact top-``k`` other tracks per track by cosine of content vectors."""
    index = build_index(vectors.select("track_id", unit_vector(F.col("vector")).alias("vector")), "vector")
    # One more than k, since a track finds itself.
    asked = index.rows.select(F.col("track_id").alias("asked_id"), F.col("vector").alias("query"), F.lit(k + 1).alias("k"))
    w = Window.partitionBy("asked_id").orderBy(rank_score(F.col("score")).desc(), F.col("track_id"))
    return (best_tracks(index, asked, "asked_id").where("asked_id <> track_id")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("asked_id").alias("track_id"), F.col("rank").cast("int"), F.col("track_id").alias("neighbor_id"),
                    F.col("score").alias("similarity")))


# --- DuckDB forms used to cross-check the exact queries -----------------------------------

PREPARE_REQUESTS_SQL = r"""
SELECT request_id, user_id,
  CASE WHEN reason IS NULL THEN
    (CASE WHEN liked IS NULL OR liked = '' THEN CAST([] AS VARCHAR[])
          ELSE list_transform(string_split(liked, ','), lambda s: trim(s))[1:5] END) END AS liked_ids,
  CAST(coalesce(n, 10) AS INTEGER) AS n,
  CASE WHEN collab_weight IS NULL OR isnan(collab_weight) THEN 0.7 WHEN collab_weight < 0 THEN 0.0
       WHEN collab_weight > 1 THEN 1.0 ELSE collab_weight END AS weight,
  reason IS NULL AS accepted, reason
FROM (SELECT *, CASE WHEN user_id IS NULL THEN 'bad_user'
  WHEN liked IS NOT NULL AND NOT regexp_full_match(liked, '([a-zA-Z0-9]{22}(,[a-zA-Z0-9]{22})*)?') THEN 'bad_liked'
  WHEN n IS NOT NULL AND (n < 1 OR n > 100) THEN 'bad_n' END AS reason FROM rec_requests)
"""


def _seed_centroid_sql() -> str:
    from cadenza.operators.features import CONTENT_VECTORS_SQL, N_FEATURES
    avgs = ", ".join(f"avg(vector[{i + 1}])" for i in range(N_FEATURES))
    return f"""
WITH p AS ({PREPARE_REQUESTS_SQL}), v AS ({CONTENT_VECTORS_SQL}),
l AS (SELECT request_id, unnest(liked_ids) AS track_id FROM p WHERE accepted)
SELECT request_id, [{avgs}] AS centroid, CAST(count(*) AS INTEGER) AS seeds
FROM l JOIN v USING (track_id) GROUP BY request_id
"""


SEED_CENTROID_SQL = _seed_centroid_sql()


def _content_scores_sql() -> str:
    from cadenza.operators.features import CONTENT_VECTORS_SQL
    return f"""
WITH p AS ({PREPARE_REQUESTS_SQL}), v AS ({CONTENT_VECTORS_SQL}), c AS ({SEED_CENTROID_SQL}),
r AS (SELECT c.request_id, c.centroid, p.liked_ids,
             least(3 * p.n + len(p.liked_ids), (SELECT count(*) FROM v)) AS k
      FROM c JOIN p USING (request_id)),
s AS (SELECT r.request_id, v.track_id, r.k, r.liked_ids,
             CASE WHEN list_inner_product(r.centroid, r.centroid) = 0 OR list_inner_product(v.vector, v.vector) = 0
                  THEN 0.0 ELSE list_inner_product(r.centroid, v.vector)
                       / (sqrt(list_inner_product(r.centroid, r.centroid)) * sqrt(list_inner_product(v.vector, v.vector)))
             END AS cosine
      FROM r, v),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(cosine, 9) DESC, track_id) AS rk FROM s)
SELECT request_id, track_id, greatest(cosine, 0.0) AS content_score
FROM ranked WHERE rk <= k AND NOT list_contains(liked_ids, track_id)
"""


CONTENT_SCORES_SQL = _content_scores_sql()


def _similar_tracks_sql() -> str:
    from cadenza.operators.features import CONTENT_VECTORS_SQL
    return f"""
WITH v AS ({CONTENT_VECTORS_SQL}),
s AS (SELECT a.track_id, b.track_id AS neighbor_id,
             CASE WHEN list_inner_product(a.vector, a.vector) = 0 OR list_inner_product(b.vector, b.vector) = 0
                  THEN 0.0 ELSE list_inner_product(a.vector, b.vector)
                       / (sqrt(list_inner_product(a.vector, a.vector)) * sqrt(list_inner_product(b.vector, b.vector)))
             END AS similarity
      FROM v a, v b WHERE a.track_id <> b.track_id)
SELECT track_id, CAST(rk AS INTEGER) AS rank, neighbor_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS rk FROM s)
WHERE rk <= 10
"""


SIMILAR_TRACKS_SQL = _similar_tracks_sql()


REQUEST_REJECTIONS_SQL = f"""
SELECT p.reason, CAST(r.requested_at AS DATE) AS day, count(*) AS requests
FROM ({PREPARE_REQUESTS_SQL}) p JOIN rec_requests r USING (request_id)
WHERE NOT p.accepted GROUP BY ALL
"""
