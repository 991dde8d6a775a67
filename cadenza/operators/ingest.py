"""Incremental ingest over landed API responses, for many listener runs at once.

Every landed record carries the ``batch_id`` of the ingest run that fetched it
(one run of one listener).  The operators reproduce what one run decides --
which artists and tracks it merges, which genres it searches, which ids are
new to the catalog manifest -- for all runs in one set-based job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.genres import FALLBACK_SEED_GENRES
from cadenza.functions.ordering import first_per_key

TRACKS_PER_GENRE = 50
SEED_GENRE_COUNT = 10
# File names end in the UTC landing stamp, e.g. ``..._20260301T000001Z.json``.
LANDING_STAMP = r"(\d{8}T\d{6}Z)\.json$"


def non_empty_id(col: str = "id") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def landing_stamp(path: Column) -> Column:
    """The ``YYYYMMDDTHHMMSSZ`` stamp of a landed file name (sorts chronologically)."""
    return F.nullif(F.regexp_extract(path, LANDING_STAMP, 1), F.lit(""))


def landing_time(path: Column) -> Column:
    return F.to_timestamp(landing_stamp(path), "yyyyMMdd'T'HHmmss'Z'")


def _artist_source_rank() -> Column:
    tr = F.col("time_range")
    return (F.when((F.col("data_type") == "user_top_artists") & (tr == "short_term"), 0)
            .when((F.col("data_type") == "user_top_artists") & (tr == "medium_term"), 1)
            .when(F.col("data_type") == "user_top_artists", 2)
            .otherwise(3))


def merge_artists(artist_records: DataFrame) -> DataFrame:
    """One row per (run, artist) over its top-artist and followed-artist payloads.

    The first payload (short-term list, then medium-term, then followed; then
    file and position) supplies name, popularity and followers.  Tags are the
    union of all its tag lists in first-seen order; an artist seen once keeps
    its list as landed.  Groups hold the few payloads of one artist in one run.
    """
    rows = (artist_records
            .where(F.col("data_type").isin("user_top_artists", "followed_artists") & non_empty_id())
            .select("batch_id", F.col("id").alias("artist_id"), "name", "popularity",
                    F.col("followers.total").alias("followers"),
                    F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"),
                    _artist_source_rank().alias("src"), "file_path", "pos"))
    order = F.struct("src", "file_path", "pos")
    grouped = rows.groupBy("batch_id", "artist_id").agg(
        F.min(F.struct(order.alias("o"), "name", "popularity", "followers")).alias("first"),
        F.array_sort(F.collect_list(F.struct(order.alias("o"), "genres"))).alias("lists"),
        F.count(F.lit(1)).alias("_n"))
    tags = F.when(F.col("_n") == 1, F.col("lists")[0]["genres"]).otherwise(
        F.array_distinct(F.flatten(F.transform("lists", lambda s: s["genres"]))))
    return grouped.select("batch_id", "artist_id", F.col("first.name").alias("name"),
                          F.col("first.popularity").alias("popularity"),
                          F.col("first.followers").alias("followers"), tags.alias("genres"))


def seed_genres(artist_records: DataFrame, merged: DataFrame | None = None,
                top: int = SEED_GENRE_COUNT, fallback: list[str] = FALLBACK_SEED_GENRES,
                genres: list[str] | None = None) -> DataFrame:
    """Per run, the most common tags among its merged artists, or the fallback list.

    ``genres``, even if empty, replaces both in every run.
    """
    merged = merged if merged is not None else merge_artists(artist_records)
    tags = (merged.select("batch_id", "artist_id", F.explode(F.array_distinct("genres")).alias("genre"))
            .where(F.col("genre").isNotNull()))
    counts = tags.groupBy("batch_id", "genre").agg(F.count(F.lit(1)).alias("artists"))
    batches = artist_records.select("batch_id").distinct()
    if genres is not None:
        listed = F.array(*[F.lit(g) for g in genres]).cast("array<string>")
        return (batches.select("batch_id", F.posexplode(listed).alias("_i", "genre"))
                .join(counts, ["batch_id", "genre"], "left")
                .select("batch_id", (F.col("_i") + 1).cast("int").alias("rank"), "genre",
                        F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists")))
    w = Window.partitionBy("batch_id").orderBy(F.col("artists").desc(), F.col("genre"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    untagged = batches.join(counts.select("batch_id").distinct(), "batch_id", "left_anti")
    fallback_rows = untagged.select("batch_id", F.posexplode(F.array(*[F.lit(g) for g in fallback]))
                                    .alias("_i", "genre"))
    return (ranked.select("batch_id", F.col("rank").cast("int"), "genre", F.col("artists").cast("bigint"))
            .unionByName(fallback_rows.select("batch_id", (F.col("_i") + 1).cast("int").alias("rank"), "genre",
                                              F.lit(0).cast("bigint").alias("artists"))))


def expand_catalog(track_records: DataFrame, tracks_per_genre: int = TRACKS_PER_GENRE) -> DataFrame:
    """Per run, the distinct tracks among the first N hits of each searched genre;
    the last payload (greatest file and position) wins."""
    hits = track_records.where((F.col("data_type") == "search_results") & non_empty_id()
                               & (F.col("list_rank") < tracks_per_genre))
    last = F.max(F.struct("file_path", "pos", "name", "popularity", "seed_genre", "artists")).alias("last")
    return (hits.groupBy("batch_id", F.col("id").alias("track_id"))
            .agg(last, F.count(F.lit(1)).alias("hits"))
            .select("batch_id", "track_id", F.col("last.name").alias("name"),
                    F.col("last.popularity").alias("popularity"), F.col("last.seed_genre").alias("seed_genre"),
                    "hits", F.col("last.file_path").alias("file_path"), F.col("last.pos").alias("pos"),
                    F.col("last.artists").alias("artists")))


def hits_of_genres(track_records: DataFrame, genres: list[str] | None) -> DataFrame:
    """The records without search hits of other genres than these; with None, all of them."""
    if genres is None:
        return track_records
    chosen = F.coalesce(F.col("seed_genre").isin(list(genres)), F.lit(False)) if genres else F.lit(False)
    return track_records.where((F.col("data_type") != "search_results") | chosen)


EXPAND_CATALOG_COLUMNS = ["batch_id", "track_id", "name", "popularity", "seed_genre", "hits"]


def merge_tracks(track_records: DataFrame, expanded: DataFrame | None = None) -> DataFrame:
    """Per run, search hits united with the listener's top tracks.

    A track found by search keeps its winning search row; otherwise the first
    top-list row wins (short-term list first, then position).
    """
    expanded = expanded if expanded is not None else expand_catalog(track_records)
    search = expanded.select("batch_id", "track_id", F.lit("search").alias("source"), "file_path", "pos", "name",
                             "artists", F.lit(0).alias("_p"), F.lit(0).alias("_t"))
    tr = F.col("time_range")
    top = (track_records.where((F.col("data_type") == "user_top_tracks") & non_empty_id())
           .select("batch_id", F.col("id").alias("track_id"),
                   F.concat(F.lit("top_"), F.coalesce(tr, F.lit("unknown"))).alias("source"),
                   "file_path", "pos", "name", "artists", F.lit(1).alias("_p"),
                   F.when(tr == "short_term", 0).when(tr == "medium_term", 1).otherwise(2).alias("_t")))
    both = search.unionByName(top)
    first = first_per_key(both, ["batch_id", "track_id"], ["_p", "_t", "pos", "file_path"])
    # The chosen row's credited artists travel along, so later steps need not
    # join back to the landed records.
    return first.select("batch_id", "track_id", "source", "file_path", "pos", "name", "artists")


MERGE_TRACKS_COLUMNS = ["batch_id", "track_id", "source", "file_path", "pos", "name"]


def landed_ids(track_records: DataFrame, artist_records: DataFrame) -> DataFrame:
    tracks = track_records.where(non_empty_id()).select(F.lit("tracks").alias("data_type"), "id")
    artists = artist_records.where(non_empty_id()).select(F.lit("artists").alias("data_type"), "id")
    return tracks.unionByName(artists).distinct()


def new_ids(track_records: DataFrame, artist_records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed ids that the manifest does not hold under the same data type."""
    known = manifest.select("data_type", "id")
    return landed_ids(track_records, artist_records).join(known, ["data_type", "id"], "left_anti")


def update_manifest(manifest: DataFrame, new: DataFrame, run_time) -> DataFrame:
    """Set union of stored and new ids per data type, stamped with the run time."""
    t = F.lit(run_time).cast("timestamp")
    stored = manifest.groupBy("data_type", "id").agg(F.min("updated_at").alias("added_at"))
    fresh = new.select("data_type", "id").distinct().join(stored.select("data_type", "id"), ["data_type", "id"],
                                                          "left_anti").withColumn("added_at", t)
    rows = stored.unionByName(fresh)
    # One row per data type: the run time if the type received a new id.
    per_type = (manifest.groupBy("data_type").agg(F.max("updated_at").alias("_stored_last"))
                .join(fresh.groupBy("data_type").agg(F.count(F.lit(1)).alias("_new")), "data_type", "full")
                .select("data_type", F.when(F.col("_new") > 0, t).otherwise(F.col("_stored_last"))
                        .alias("last_updated")))
    return rows.join(per_type, "data_type").select("data_type", "id", "added_at", "last_updated")


def _credited_artists(chosen: DataFrame) -> DataFrame:
    """``(batch_id, artist_id)`` for every credited artist of the chosen rows."""
    return (chosen.select("batch_id", F.explode(F.coalesce(
        "artists", F.array().cast("array<struct<id:string,name:string>>"))).alias("a"))
        .select("batch_id", F.col("a.id").alias("artist_id")))


def artist_worklist(track_records: DataFrame, artist_records: DataFrame, manifest: DataFrame,
                    merged_tracks: DataFrame | None = None, merged_artists: DataFrame | None = None) -> DataFrame:
    """Per run with new tracks: credited and listener artists not yet in the manifest,
    marked ``held`` when the run has the artist's payload, else ``lookup``."""
    merged_tracks = merged_tracks if merged_tracks is not None else merge_tracks(track_records)
    merged_artists = merged_artists if merged_artists is not None else merge_artists(artist_records)
    known_tracks = manifest.where(F.col("data_type") == "tracks").select(F.col("id").alias("track_id"))
    new_tracks = merged_tracks.join(known_tracks, "track_id", "left_anti")
    runs = new_tracks.select("batch_id").distinct()
    credited = _credited_artists(new_tracks)
    listener = merged_artists.join(runs, "batch_id", "left_semi").select("batch_id", "artist_id")
    known_artists = manifest.where(F.col("data_type") == "artists").select(F.col("id").alias("artist_id"))
    candidates = (credited.unionByName(listener).where(non_empty_id("artist_id")).distinct()
                  .join(known_artists, "artist_id", "left_anti"))
    held = merged_artists.select("batch_id", "artist_id", F.lit(True).alias("_held"))
    return (candidates.join(held, ["batch_id", "artist_id"], "left")
            .select("batch_id", "artist_id",
                    F.when(F.col("_held"), F.lit("held")).otherwise(F.lit("lookup")).alias("status")))


RESOLVED_FEATURES = ["danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
                     "instrumentalness", "liveness", "valence", "tempo"]


def resolve_features(requested: DataFrame, provider_matches: DataFrame, provider_features: DataFrame) -> DataFrame:
    """Attach the second provider's features to requested ``track_id`` values.

    The track id is the last path segment of the lookup's ``href``; the latest
    mapping wins, and the earliest feature record of the provider id is used.
    Requested tracks without a mapping or a feature record drop out.
    """
    segment = F.substring_index(F.col("href"), "/", -1)
    mappings = (provider_matches.where(F.col("href").isNotNull() & F.col("id").isNotNull())
                .select(segment.alias("track_id"), F.col("id").alias("provider_id"), "file_path", "pos")
                .where(F.col("track_id") != "")
                .join(requested.select("track_id").distinct(), "track_id", "left_semi"))
    latest = first_per_key(mappings, ["track_id"], [F.col("file_path").desc(), F.col("pos").desc()])
    feats = first_per_key(provider_features.where(F.col("id").isNotNull()), ["id"], ["file_path", "pos"])
    return (latest.select("track_id", "provider_id")
            .join(feats.select(F.col("id").alias("provider_id"), *RESOLVED_FEATURES), "provider_id")
            .select("track_id", "provider_id", *RESOLVED_FEATURES))


def missing_feature_ids(manifest: DataFrame, feature_records: DataFrame) -> DataFrame:
    """Manifest tracks with no landed audio-feature record at all."""
    have = feature_records.where(F.col("id").isNotNull()).select(F.col("id").alias("track_id"))
    return (manifest.where(F.col("data_type") == "tracks").select(F.col("id").alias("track_id")).distinct()
            .join(have, "track_id", "left_anti"))


# --- the whole ingest as one set-based job ----------------------------------------------------

def run_order(track_records: DataFrame, artist_records: DataFrame) -> DataFrame:
    """``(batch_id, stamp)``: runs are taken by earliest landing stamp, then id."""
    stamps = (track_records.select("batch_id", "file_path").unionByName(artist_records.select("batch_id", "file_path"))
              .groupBy("batch_id").agg(F.min(landing_stamp(F.col("file_path"))).alias("stamp")))
    return stamps


def ingest_plan(track_records: DataFrame, artist_records: DataFrame, manifest: DataFrame,
                provider_matches: DataFrame, provider_features: DataFrame, materialize=None,
                genres: list[str] | None = None, tracks_per_genre: int = TRACKS_PER_GENRE) -> dict[str, DataFrame]:
    """What a sequence of ingest runs lands, computed without a loop over runs.

    Runs are ordered by (earliest landing stamp, batch_id).  A run's new tracks
    are its merged tracks not yet known, so a track is landed by the first run
    that merges it (unless the manifest holds it); runs landing no track land
    nothing else.  An artist is landed by the first run with new tracks whose
    worklist names it (unless the manifest holds it).  Features are resolved
    for each landed track.  Each step is a ``min`` over runs per id.

    ``materialize`` (for example ``lambda df: df.checkpoint()``) is applied to
    the intermediate tables that several later steps read, so a job that
    writes every part computes each of them once.

    ``genres``, if given, are the only ones whose search hits count; an empty list
    leaves the listeners' top tracks. ``tracks_per_genre`` is how many hits count.
    """
    keep = materialize or (lambda df: df)
    order = run_order(track_records, artist_records)
    merged = merge_tracks(track_records, expand_catalog(hits_of_genres(track_records, genres), tracks_per_genre)).join(order, "batch_id")
    known_tracks = manifest.where(F.col("data_type") == "tracks").select(F.col("id").alias("track_id"))
    first_run = (merged.join(known_tracks, "track_id", "left_anti")
                 .groupBy("track_id").agg(F.min(F.struct("stamp", "batch_id", "file_path", "pos", "artists"))
                                          .alias("r")))
    tracks = keep(first_run.select("track_id", F.col("r.batch_id").alias("batch_id"),
                                   F.col("r.stamp").alias("stamp"), F.col("r.file_path").alias("file_path"),
                                   F.col("r.pos").alias("pos"), F.col("r.artists").alias("artists")))
    runs = tracks.select("batch_id", "stamp").distinct()
    credited = _credited_artists(tracks)
    listener = keep(merge_artists(artist_records).join(runs.select("batch_id"), "batch_id", "left_semi"))
    known_artists = manifest.where(F.col("data_type") == "artists").select(F.col("id").alias("artist_id"))
    candidates = (credited.unionByName(listener.select("batch_id", "artist_id"))
                  .where(non_empty_id("artist_id")).distinct()
                  .join(known_artists, "artist_id", "left_anti").join(runs, "batch_id"))
    artists = keep(candidates.groupBy("artist_id").agg(F.min(F.struct("stamp", "batch_id")).alias("r"))
                   .select("artist_id", F.col("r.batch_id").alias("batch_id")))
    features = keep(resolve_features(tracks.select("track_id"), provider_matches, provider_features).join(
        tracks.select("track_id", "batch_id"), "track_id"))
    landed = (tracks.select(F.lit("tracks").alias("data_type"), F.col("track_id").alias("id"), "batch_id")
              .unionByName(features.select(F.lit("audio_features").alias("data_type"),
                                           F.col("track_id").alias("id"), "batch_id"))
              .unionByName(artists.select(F.lit("artists").alias("data_type"), F.col("artist_id").alias("id"),
                                          "batch_id")))
    return {"tracks": tracks, "artists": artists, "features": features, "landed": landed, "listener": listener}


def land_artists(artists: DataFrame, listener: DataFrame, artist_records: DataFrame) -> DataFrame:
    """New artists with their payload: the one merged for the introducing run, else one that was looked up.

    Of several lookups the first in arrival order counts, whichever run made it.
    Artists without any payload are left out.
    """
    lookups = first_per_key(artist_records.where((F.col("data_type") == "artists") & non_empty_id()), ["id"], ["file_path", "pos"])
    payload = [F.col(c) for c in ("name", "popularity", "followers", "genres")]
    held = listener.select("batch_id", "artist_id", F.struct(*payload).alias("held"))
    found = lookups.select(F.col("id").alias("artist_id"), F.struct(
        "name", "popularity", F.col("followers.total").alias("followers"), "genres").alias("lookup"))
    both = artists.join(held, ["batch_id", "artist_id"], "left").join(found, "artist_id", "left")
    chosen = both.select("artist_id", "batch_id", F.when(F.col("held").isNotNull(), "held").otherwise("lookup").alias("source"),
                         F.coalesce("held", "lookup").alias("p")).where("p IS NOT NULL")
    return chosen.select("artist_id", "batch_id", "source", "p.name", "p.popularity", "p.followers",
                         F.coalesce("p.genres", F.array().cast("array<string>")).alias("genres"))


def growth_by_day(landed: DataFrame, order: DataFrame) -> DataFrame:
    """Ids newly landed per landing day (the day of each run's earliest landing stamp)."""
    day = F.to_date(F.to_timestamp(F.col("stamp"), "yyyyMMdd'T'HHmmss'Z'")).alias("day")
    return (landed.join(order.select("batch_id", day), "batch_id")
            .groupBy("day").agg(
                F.count_if(F.col("data_type") == "tracks").alias("tracks"),
                F.count_if(F.col("data_type") == "artists").alias("artists"),
                F.count_if(F.col("data_type") == "audio_features").alias("audio_features")))


def batch_counts(landed: DataFrame, order: DataFrame) -> DataFrame:
    """Numbers of new tracks, features and artists landed by every run of ``order``, zeros included."""
    return order.select("batch_id").join(landed, "batch_id", "left").groupBy("batch_id").agg(
        F.count_if(F.col("data_type") == "tracks").alias("tracks"),
        F.count_if(F.col("data_type") == "audio_features").alias("audio_features"),
        F.count_if(F.col("data_type") == "artists").alias("artists"))


# --- DuckDB forms used to cross-check the ingest operators ---------------------------------

MERGE_ARTISTS_SQL = r"""
WITH r AS (
  SELECT batch_id, id AS artist_id, name, popularity, followers.total AS followers,
         coalesce(genres, CAST([] AS VARCHAR[])) AS genres,
         CASE WHEN data_type = 'user_top_artists' AND time_range = 'short_term' THEN 0
              WHEN data_type = 'user_top_artists' AND time_range = 'medium_term' THEN 1
              WHEN data_type = 'user_top_artists' THEN 2 ELSE 3 END AS src, file_path, pos
  FROM artist_records
  WHERE data_type IN ('user_top_artists', 'followed_artists') AND id IS NOT NULL AND id <> ''),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, artist_id ORDER BY src, file_path, pos) AS rn,
                        count(*) OVER (PARTITION BY batch_id, artist_id) AS cnt FROM r) WHERE rn = 1),
seen AS (
  SELECT batch_id, artist_id, tag, min(struct_pack(s := src, f := file_path, p := pos, i := idx)) AS first_seen
  FROM (SELECT batch_id, artist_id, src, file_path, pos, unnest(genres) AS tag,
               generate_subscripts(genres, 1) AS idx FROM r)
  GROUP BY batch_id, artist_id, tag),
unioned AS (SELECT batch_id, artist_id, list(tag ORDER BY first_seen) AS tags FROM seen GROUP BY batch_id, artist_id)
SELECT f.batch_id, f.artist_id, f.name, f.popularity, f.followers,
       CASE WHEN f.cnt = 1 THEN f.genres ELSE coalesce(u.tags, CAST([] AS VARCHAR[])) END AS genres
FROM firsts f LEFT JOIN unioned u USING (batch_id, artist_id)
"""

SEED_GENRES_SQL = f"""
WITH m AS ({MERGE_ARTISTS_SQL}),
t AS (SELECT DISTINCT batch_id, artist_id, unnest(genres) AS genre FROM m),
c AS (SELECT batch_id, genre, count(*) AS artists FROM t WHERE genre IS NOT NULL GROUP BY batch_id, genre),
ranked AS (SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY artists DESC, genre) AS INTEGER)
                  AS rank, genre, artists FROM c),
fb AS (SELECT DISTINCT batch_id FROM artist_records WHERE batch_id NOT IN (SELECT batch_id FROM c))
SELECT * FROM ranked WHERE rank <= 10
UNION ALL
SELECT fb.batch_id, CAST(g.i AS INTEGER), g.genre, 0
FROM fb, (SELECT unnest(['{"', '".join(FALLBACK_SEED_GENRES)}']) AS genre,
                 unnest(range(1, {len(FALLBACK_SEED_GENRES) + 1})) AS i) g
"""

EXPAND_CATALOG_SQL = """
SELECT batch_id, track_id, name, popularity, seed_genre, hits FROM (
  SELECT batch_id, id AS track_id, name, popularity, seed_genre,
         row_number() OVER (PARTITION BY batch_id, id ORDER BY file_path DESC, pos DESC) AS rn,
         count(*) OVER (PARTITION BY batch_id, id) AS hits
  FROM track_records
  WHERE data_type = 'search_results' AND id IS NOT NULL AND id <> '' AND list_rank < 50)
WHERE rn = 1
"""

MERGE_TRACKS_SQL = """
WITH s AS (
  SELECT batch_id, track_id, 'search' AS source, file_path, pos, name, 0 AS p, 0 AS t FROM (
    SELECT batch_id, id AS track_id, file_path, pos, name,
           row_number() OVER (PARTITION BY batch_id, id ORDER BY file_path DESC, pos DESC) AS rn
    FROM track_records
    WHERE data_type = 'search_results' AND id IS NOT NULL AND id <> '' AND list_rank < 50) WHERE rn = 1),
u AS (
  SELECT batch_id, id AS track_id, 'top_' || coalesce(time_range, 'unknown') AS source, file_path, pos, name, 1 AS p,
         CASE time_range WHEN 'short_term' THEN 0 WHEN 'medium_term' THEN 1 ELSE 2 END AS t
  FROM track_records WHERE data_type = 'user_top_tracks' AND id IS NOT NULL AND id <> '')
SELECT batch_id, track_id, source, file_path, pos, name FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, track_id ORDER BY p, t, pos, file_path) AS rn
  FROM (SELECT * FROM s UNION ALL SELECT * FROM u)) WHERE rn = 1
"""

NEW_IDS_SQL = """
SELECT DISTINCT 'tracks' AS data_type, id FROM track_records
WHERE id IS NOT NULL AND id <> '' AND id NOT IN (SELECT id FROM catalog_manifest WHERE data_type = 'tracks')
UNION ALL
SELECT DISTINCT 'artists', id FROM artist_records
WHERE id IS NOT NULL AND id <> '' AND id NOT IN (SELECT id FROM catalog_manifest WHERE data_type = 'artists')
"""

UPDATE_MANIFEST_SQL_TEMPLATE = f"""
WITH n AS ({NEW_IDS_SQL}),
stored AS (SELECT data_type, id, min(updated_at) AS added_at FROM catalog_manifest GROUP BY data_type, id),
rows AS (SELECT * FROM stored UNION ALL SELECT data_type, id, TIMESTAMPTZ '{{at}}' FROM n),
last AS (
  SELECT data_type, CASE WHEN data_type IN (SELECT data_type FROM n) THEN TIMESTAMPTZ '{{at}}'
                         ELSE max(updated_at) END AS last_updated
  FROM (SELECT data_type, updated_at FROM catalog_manifest UNION ALL SELECT data_type, NULL FROM n)
  GROUP BY data_type)
SELECT rows.data_type, id, added_at, last_updated FROM rows JOIN last USING (data_type)
"""

ARTIST_WORKLIST_SQL = f"""
WITH mt AS ({MERGE_TRACKS_SQL}), ma AS ({MERGE_ARTISTS_SQL}),
nt AS (SELECT * FROM mt WHERE track_id NOT IN (SELECT id FROM catalog_manifest WHERE data_type = 'tracks')),
runs AS (SELECT DISTINCT batch_id FROM nt),
credited AS (SELECT nt.batch_id, unnest(tr.artists).id AS artist_id FROM nt
             JOIN track_records tr USING (file_path, pos)),
cand AS (SELECT DISTINCT batch_id, artist_id FROM (
           SELECT * FROM credited UNION ALL SELECT batch_id, artist_id FROM ma WHERE batch_id IN (SELECT * FROM runs))
         WHERE artist_id IS NOT NULL AND artist_id <> ''
           AND artist_id NOT IN (SELECT id FROM catalog_manifest WHERE data_type = 'artists'))
SELECT c.batch_id, c.artist_id,
       CASE WHEN EXISTS (SELECT 1 FROM ma WHERE ma.batch_id = c.batch_id AND ma.artist_id = c.artist_id)
            THEN 'held' ELSE 'lookup' END AS status
FROM cand c
"""

RESOLVE_FEATURES_SQL_TEMPLATE = """
WITH req AS ({requested}),
m AS (SELECT * FROM (
  SELECT string_split(href, '/')[-1] AS track_id, id AS provider_id,
         row_number() OVER (PARTITION BY string_split(href, '/')[-1] ORDER BY file_path DESC, pos DESC) AS rn
  FROM provider_matches WHERE href IS NOT NULL AND id IS NOT NULL AND string_split(href, '/')[-1] <> '')
  WHERE rn = 1 AND track_id IN (SELECT track_id FROM req)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_path, pos) AS rn
                     FROM provider_features WHERE id IS NOT NULL) WHERE rn = 1)
SELECT m.track_id, m.provider_id, f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness,
       f.acousticness, f.instrumentalness, f.liveness, f.valence, f.tempo
FROM m JOIN f ON f.id = m.provider_id
"""

RESOLVE_FEATURES_SQL = RESOLVE_FEATURES_SQL_TEMPLATE.format(
    requested="SELECT DISTINCT id AS track_id FROM track_records WHERE id IS NOT NULL AND id <> ''")

BACKFILL_FEATURES_SQL = RESOLVE_FEATURES_SQL_TEMPLATE.format(
    requested="SELECT DISTINCT id AS track_id FROM catalog_manifest WHERE data_type = 'tracks' AND id NOT IN "
              "(SELECT id FROM feature_records WHERE id IS NOT NULL)")

INGEST_RUN_SQL = f"""
WITH ord AS (
  SELECT batch_id, min(regexp_extract(file_path, '(\\d{{8}}T\\d{{6}}Z)\\.json$', 1)) AS stamp
  FROM (SELECT batch_id, file_path FROM track_records UNION ALL SELECT batch_id, file_path FROM artist_records)
  GROUP BY batch_id),
mt AS (SELECT * FROM ({MERGE_TRACKS_SQL}) JOIN ord USING (batch_id)),
t AS (SELECT * FROM (
  SELECT track_id, batch_id, stamp, file_path, pos,
         row_number() OVER (PARTITION BY track_id ORDER BY stamp, batch_id) AS rn
  FROM mt WHERE track_id NOT IN (SELECT id FROM catalog_manifest WHERE data_type = 'tracks')) WHERE rn = 1),
runs AS (SELECT DISTINCT batch_id, stamp FROM t),
credited AS (SELECT t.batch_id, unnest(tr.artists).id AS artist_id FROM t JOIN track_records tr USING (file_path, pos)),
cand AS (
  SELECT DISTINCT c.batch_id, c.artist_id, runs.stamp FROM (
    SELECT * FROM credited
    UNION ALL SELECT batch_id, artist_id FROM ({MERGE_ARTISTS_SQL}) WHERE batch_id IN (SELECT batch_id FROM runs)) c
  JOIN runs USING (batch_id)
  WHERE c.artist_id IS NOT NULL AND c.artist_id <> ''
    AND c.artist_id NOT IN (SELECT id FROM catalog_manifest WHERE data_type = 'artists')),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY stamp, batch_id) AS rn FROM cand)
      WHERE rn = 1),
f AS ({RESOLVE_FEATURES_SQL_TEMPLATE.format(requested="SELECT track_id FROM t")})
SELECT 'tracks' AS data_type, track_id AS id, batch_id FROM t
UNION ALL SELECT 'artists', artist_id, batch_id FROM a
UNION ALL SELECT 'audio_features', f.track_id, t.batch_id FROM f JOIN t USING (track_id)
"""

# The manifest update at the default run time of the named query.
UPDATE_MANIFEST_SQL = UPDATE_MANIFEST_SQL_TEMPLATE.format(at="2026-09-01 00:00:00+00")

CATALOG_GROWTH_DAILY_SQL = f"""
WITH l AS ({INGEST_RUN_SQL}),
ord AS (
  SELECT batch_id, min(regexp_extract(file_path, '(\\d{{8}}T\\d{{6}}Z)\\.json$', 1)) AS stamp
  FROM (SELECT batch_id, file_path FROM track_records UNION ALL SELECT batch_id, file_path FROM artist_records)
  GROUP BY batch_id)
SELECT CAST(strptime(stamp, '%Y%m%dT%H%M%SZ') AS DATE) AS day,
       count(*) FILTER (WHERE data_type = 'tracks') AS tracks,
       count(*) FILTER (WHERE data_type = 'artists') AS artists,
       count(*) FILTER (WHERE data_type = 'audio_features') AS audio_features
FROM l JOIN ord USING (batch_id) GROUP BY ALL
"""

LAND_ARTISTS_SQL = f"""
WITH new AS (SELECT id AS artist_id, batch_id FROM ({INGEST_RUN_SQL}) WHERE data_type = 'artists'),
held AS (SELECT * FROM ({MERGE_ARTISTS_SQL})),
found AS (SELECT id AS artist_id, name, popularity, followers.total AS followers, genres FROM artist_records
          WHERE data_type = 'artists' QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path, pos) = 1)
SELECT artist_id, batch_id, 'held' AS source, name, popularity, followers, coalesce(genres, []) AS genres
FROM new JOIN held USING (artist_id, batch_id)
UNION ALL
SELECT artist_id, batch_id, 'lookup', name, popularity, followers, coalesce(genres, [])
FROM (SELECT * FROM new ANTI JOIN held USING (artist_id, batch_id)) JOIN found USING (artist_id)
"""

INGEST_RUN_COUNTS_SQL = f"""
WITH landed AS (SELECT data_type, batch_id FROM ({INGEST_RUN_SQL}) WHERE data_type <> 'artists'
                UNION ALL SELECT 'artists', batch_id FROM ({LAND_ARTISTS_SQL})),
runs AS (SELECT batch_id FROM track_records UNION SELECT batch_id FROM artist_records)
SELECT batch_id, count(*) FILTER (WHERE data_type = 'tracks') AS tracks,
       count(*) FILTER (WHERE data_type = 'audio_features') AS audio_features,
       count(*) FILTER (WHERE data_type = 'artists') AS artists
FROM runs LEFT JOIN landed USING (batch_id) GROUP BY batch_id
"""
