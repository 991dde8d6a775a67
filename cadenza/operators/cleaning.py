"""Bronze to silver: flatten landed payloads, drop invalid records, keep the
earliest record per id, parse dates, scale and clip audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.dates import parse_release_date as parse_date_expr
from cadenza.functions.dates import release_date_sql
from cadenza.functions.genres import tag_category, tag_category_sql, tags_category, tags_category_sql
from cadenza.functions.numeric import FEATURE_RANGES, UNIT_FEATURES, clip_unit, nan_to_null, outside, scale_range
from cadenza.functions.ordering import first_per_key, global_positions
from cadenza.session import ensure_checkpoint_dir
from cadenza.sources.landed import ARRIVAL_ORDER, PAYLOAD_COLUMNS

FEATURE_DOUBLES = ["danceability", "energy", "loudness", "speechiness", "acousticness",
                   "instrumentalness", "liveness", "valence", "tempo"]
REQUIRED_FEATURES = ["danceability", "energy", "tempo"]

SILVER_TRACK_COLUMNS = ["track_id", "name", "popularity", "duration_ms", "explicit",
                        "primary_artist_id", "primary_artist_name", "album_id", "album_name",
                        "release_date"]
SILVER_FEATURE_COLUMNS = ["track_id", "danceability", "energy", "key", "loudness", "mode",
                          "speechiness", "acousticness", "instrumentalness", "liveness",
                          "valence", "tempo", "duration_ms", "time_signature"]
SILVER_ARTIST_COLUMNS = ["artist_id", "name", "popularity", "followers", "genres", "primary_genre"]


def non_empty(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def any_not_null(columns: list[str]):
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return cond


def drop_null_elements(df: DataFrame, payload_columns: list[str]) -> DataFrame:
    """Drop rows that stand for a null array element: every payload column is null."""
    return df.where(any_not_null(payload_columns))


def read_bronze(track_records: DataFrame) -> DataFrame:
    """Landed track records in arrival order, null elements dropped.

    ``arrival`` is the 1-based position among kept rows in ``(file_path, pos)``
    order, computed as a range-partitioned running count (see
    :func:`ordered_offsets`): no task sorts more than its range of rows, even
    when one file holds a large share of them.
    """
    ensure_checkpoint_dir(track_records.sparkSession)
    kept = drop_null_elements(track_records, PAYLOAD_COLUMNS["track_records"]).select("file_path", "pos", "id")
    numbered = global_positions(kept, list(ARRIVAL_ORDER), "arrival")
    return numbered.select("file_path", "pos", F.col("arrival").cast("bigint"), "id")


READ_BRONZE_SQL = """
SELECT file_path, pos, row_number() OVER (ORDER BY file_path, pos) AS arrival, id
FROM track_records
WHERE NOT (id IS NULL AND name IS NULL AND popularity IS NULL AND duration_ms IS NULL
           AND explicit IS NULL AND artists IS NULL AND album IS NULL)
"""


def parse_release_dates(track_records: DataFrame) -> DataFrame:
    """Each distinct raw release-date string with its parsed date."""
    raw = track_records.select(F.col("album.release_date").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", parse_date_expr(F.col("raw")).alias("release_date"))


PARSE_RELEASE_DATE_SQL = f"""
SELECT raw, {release_date_sql('raw')} AS release_date
FROM (SELECT DISTINCT album.release_date AS raw FROM track_records WHERE album.release_date IS NOT NULL)
"""


def valid_tracks(track_records: DataFrame) -> DataFrame:
    return track_records.where(non_empty("id") & F.col("name").isNotNull())


def project_tracks(rows: DataFrame, *keep: str) -> DataFrame:
    """Silver track columns of landed track rows (plus any ``keep`` columns)."""
    primary = F.get(F.col("artists"), 0)
    return rows.select(*keep,
        F.col("id").alias("track_id"),
        "name",
        F.col("popularity").try_cast("int").alias("popularity"),
        "duration_ms",
        "explicit",
        F.nullif(primary.getField("id"), F.lit("")).alias("primary_artist_id"),
        primary.getField("name").alias("primary_artist_name"),
        F.col("album.id").alias("album_id"),
        F.col("album.name").alias("album_name"),
        parse_date_expr(F.col("album.release_date")).alias("release_date"),
    )


def clean_tracks(track_records: DataFrame) -> DataFrame:
    """Silver tracks: one row per track id, the earliest valid landed record.

    Invalid records (null or empty id, null name) are dropped *before* picking
    the first record, so a bad early record never hides a good later one.
    """
    first = first_per_key(valid_tracks(track_records), ["id"], [F.col(c) for c in ARRIVAL_ORDER])
    return project_tracks(first)


CLEAN_TRACKS_SQL = f"""
SELECT id AS track_id, name, try_cast(popularity AS INTEGER) AS popularity, duration_ms, explicit,
       nullif(artists[1].id, '') AS primary_artist_id, artists[1].name AS primary_artist_name,
       album.id AS album_id, album.name AS album_name,
       {release_date_sql('album.release_date')} AS release_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_path, pos) AS rn
  FROM track_records WHERE id IS NOT NULL AND id <> '' AND name IS NOT NULL
) WHERE rn = 1
"""


def valid_artists(artist_records: DataFrame) -> DataFrame:
    return artist_records.where(non_empty("id") & F.col("name").isNotNull())


def project_artists(rows: DataFrame, *keep: str) -> DataFrame:
    """Silver artist columns of landed artist rows (plus any ``keep`` columns)."""
    tags = F.coalesce(F.col("genres"), F.array().cast("array<string>"))
    return rows.select(*keep,
        F.col("id").alias("artist_id"),
        "name",
        F.col("popularity").try_cast("int").alias("popularity"),
        F.col("followers.total").alias("followers"),
        F.array_join(tags, ",").alias("genres"),
        tags_category(F.col("genres")).alias("primary_genre"),
    )


def clean_artists(artist_records: DataFrame) -> DataFrame:
    """Silver artists: earliest valid record per id, tags joined, genre category added."""
    first = first_per_key(valid_artists(artist_records), ["id"], [F.col(c) for c in ARRIVAL_ORDER])
    return project_artists(first)


CLEAN_ARTISTS_SQL = f"""
SELECT id AS artist_id, name, try_cast(popularity AS INTEGER) AS popularity,
       followers.total AS followers,
       coalesce(array_to_string(list_filter(genres, lambda g: g IS NOT NULL), ','), '') AS genres,
       {tags_category_sql('genres')} AS primary_genre
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_path, pos) AS rn
  FROM artist_records WHERE id IS NOT NULL AND id <> '' AND name IS NOT NULL
) WHERE rn = 1
"""


def _features_nan_as_null(feature_records: DataFrame) -> DataFrame:
    return feature_records.withColumns({c: nan_to_null(F.col(c)) for c in FEATURE_DOUBLES})


def _valid_features(feature_records: DataFrame) -> DataFrame:
    df = _features_nan_as_null(feature_records)
    return df.where(non_empty("id") & F.col("danceability").isNotNull()
                    & F.col("energy").isNotNull() & F.col("tempo").isNotNull())


def _first_valid_features(feature_records: DataFrame) -> DataFrame:
    return first_per_key(_valid_features(feature_records), ["id"], [F.col(c) for c in ARRIVAL_ORDER])


def project_features(rows: DataFrame, *keep: str) -> DataFrame:
    """Scaled and clipped silver feature columns of valid feature rows."""
    out = {"track_id": F.col("id")}
    for c in SILVER_FEATURE_COLUMNS[1:]:
        if c in FEATURE_RANGES:
            lo, hi = FEATURE_RANGES[c]
            out[c] = scale_range(F.col(c), lo, hi)
        elif c in UNIT_FEATURES:
            out[c] = clip_unit(F.col(c))
        else:
            out[c] = F.col(c)
    return rows.select(*keep, *[v.alias(k) for k, v in out.items()])


def valid_features(feature_records: DataFrame) -> DataFrame:
    return _valid_features(feature_records)


def clean_audio_features(feature_records: DataFrame) -> DataFrame:
    """Silver audio features: earliest complete record per track, scaled to [0, 1]."""
    return project_features(_first_valid_features(feature_records))


def _scale_sql(c: str) -> str:
    if c in FEATURE_RANGES:
        lo, hi = FEATURE_RANGES[c]
        x = f"((CAST({c} AS DOUBLE) - ({lo})) / ({hi - lo}))"
    else:
        x = c
    return f"CASE WHEN {x} < 0 THEN 0.0 WHEN {x} > 1 THEN 1.0 ELSE {x} END"


_NAN_SELECT = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in FEATURE_DOUBLES)
_VALID_FEATURES_SQL = f"""
  SELECT file_path, pos, id, key, mode, duration_ms, time_signature, {_NAN_SELECT}
  FROM feature_records
"""

CLEAN_AUDIO_FEATURES_SQL = f"""
SELECT id AS track_id,
       {', '.join(_scale_sql(c) + ' AS ' + c if (c in FEATURE_RANGES or c in UNIT_FEATURES) else c
                  for c in SILVER_FEATURE_COLUMNS[1:])}
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_path, pos) AS rn
  FROM ({_VALID_FEATURES_SQL})
  WHERE id IS NOT NULL AND id <> '' AND danceability IS NOT NULL AND energy IS NOT NULL AND tempo IS NOT NULL
) WHERE rn = 1
"""

STATS_COLUMNS = ["key", "loudness", "tempo", "time_signature"] + UNIT_FEATURES


def _bounds(c: str) -> tuple[float, float]:
    return FEATURE_RANGES.get(c, (0.0, 1.0))


def cleaning_stats(feature_records: DataFrame) -> DataFrame:
    """Rows dropped for missing required features (before dedup) and raw values
    outside each column's range among the kept rows (before scaling).

    Two single-pass aggregates; the second reuses the deduplicated rows.
    """
    df = _features_nan_as_null(feature_records)
    dropped = df.where(non_empty("id")).agg(
        F.count_if(F.col("danceability").isNull() | F.col("energy").isNull() | F.col("tempo").isNull())
        .alias("dropped_null_features"))
    kept = _first_valid_features(feature_records)
    ranges = kept.agg(*[F.count_if(outside(F.col(c), *_bounds(c))).alias(c) for c in STATS_COLUMNS])
    return unpivot_counts(dropped, ["dropped_null_features"]).unionByName(unpivot_counts(ranges, STATS_COLUMNS))


def unpivot_counts(one_row: DataFrame, columns: list[str]) -> DataFrame:
    """Turn a one-row aggregate into ``(metric, rows)`` rows, in column order."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("rows")) for m in columns
    ])).alias("s")).select("s.metric", "s.rows")


def _stats_sql() -> str:
    parts = [
        "SELECT 'dropped_null_features' AS metric, count(*) AS rows FROM "
        f"({_VALID_FEATURES_SQL}) WHERE id IS NOT NULL AND id <> '' AND "
        "(danceability IS NULL OR energy IS NULL OR tempo IS NULL)"
    ]
    kept = (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_path, pos) AS rn "
            f"FROM ({_VALID_FEATURES_SQL}) WHERE id IS NOT NULL AND id <> '' AND danceability IS NOT NULL "
            f"AND energy IS NOT NULL AND tempo IS NOT NULL) WHERE rn = 1)")
    for c in STATS_COLUMNS:
        lo, hi = _bounds(c)
        parts.append(f"SELECT '{c}' AS metric, count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS rows FROM {kept}")
    return "\nUNION ALL\n".join(parts)


CLEANING_STATS_SQL = _stats_sql()


def tag_categories(artist_records: DataFrame) -> DataFrame:
    """Every distinct raw tag on artist payloads with its genre category."""
    tags = (artist_records.select(F.explode(F.col("genres")).alias("tag"))
            .where(F.col("tag").isNotNull()).distinct())
    return tags.select("tag", tag_category(F.col("tag")).alias("category"))


TAG_CATEGORIES_SQL = f"""
SELECT tag, {tag_category_sql('tag')} AS category
FROM (SELECT DISTINCT unnest(genres) AS tag FROM artist_records) WHERE tag IS NOT NULL
"""
