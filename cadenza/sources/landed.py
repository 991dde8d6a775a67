"""Landed API records stored as Parquet tables, read with explicit schemas.

Every landed table carries ``file_path`` and ``pos`` (position of the element
in its landed JSON array).  Together they are the arrival order used by every
"first record wins" rule, and they identify one landed element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadenza.session import join_path

ARRIVAL_ORDER = ("file_path", "pos")

_ARRIVAL = [
    T.StructField("file_path", T.StringType()),
    T.StructField("pos", T.IntegerType()),
]
_RUN = [
    T.StructField("user_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
]

ARTIST_REF = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
ALBUM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
])
FOLLOWERS = T.StructType([T.StructField("total", T.LongType())])

TRACK_PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("artists", T.ArrayType(ARTIST_REF)),
    T.StructField("album", ALBUM),
])

ARTIST_PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("followers", FOLLOWERS),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

# The eleven audio features shared by both providers, in payload order.
AUDIO_FEATURE_FIELDS = [
    ("danceability", T.DoubleType()),
    ("energy", T.DoubleType()),
    ("key", T.IntegerType()),
    ("loudness", T.DoubleType()),
    ("mode", T.IntegerType()),
    ("speechiness", T.DoubleType()),
    ("acousticness", T.DoubleType()),
    ("instrumentalness", T.DoubleType()),
    ("liveness", T.DoubleType()),
    ("valence", T.DoubleType()),
    ("tempo", T.DoubleType()),
]

FEATURE_PAYLOAD = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(n, t) for n, t in AUDIO_FEATURE_FIELDS]
    + [T.StructField("duration_ms", T.LongType()), T.StructField("time_signature", T.IntegerType())]
)

PROVIDER_FEATURE_PAYLOAD = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("href", T.StringType())]
    + [T.StructField(n, t) for n, t in AUDIO_FEATURE_FIELDS]
)

PROVIDER_MATCH_PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("track_title", T.StringType()),
    T.StructField("href", T.StringType()),
])

PROFILE_PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("followers", FOLLOWERS),
])

_BATCH = [T.StructField("batch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]


def _fields(*groups) -> T.StructType:
    out = []
    for g in groups:
        out.extend(g.fields if isinstance(g, T.StructType) else g)
    return T.StructType(out)


SCHEMAS: dict[str, T.StructType] = {
    "track_records": _fields(
        _ARRIVAL,
        [T.StructField("data_type", T.StringType()), T.StructField("time_range", T.StringType()),
         T.StructField("seed_genre", T.StringType()), T.StructField("list_rank", T.IntegerType())],
        _RUN, TRACK_PAYLOAD),
    "artist_records": _fields(
        _ARRIVAL,
        [T.StructField("data_type", T.StringType()), T.StructField("time_range", T.StringType())],
        _RUN, ARTIST_PAYLOAD),
    "feature_records": _fields(_ARRIVAL, _BATCH, FEATURE_PAYLOAD),
    "provider_matches": _fields(_ARRIVAL, _BATCH, PROVIDER_MATCH_PAYLOAD),
    "provider_features": _fields(_ARRIVAL, _BATCH, PROVIDER_FEATURE_PAYLOAD),
    "listener_profiles": _fields(_ARRIVAL, _BATCH, PROFILE_PAYLOAD),
    "catalog_manifest": T.StructType([
        T.StructField("data_type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "taste_weights": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]),
    "rec_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("liked", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("collab_weight", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "held_out_likes": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("liked_at", T.TimestampType()),
    ]),
}

# Payload columns of each landed record type: a row whose payload columns are
# all null is a null array element.
PAYLOAD_COLUMNS = {
    "track_records": [f.name for f in TRACK_PAYLOAD.fields],
    "artist_records": [f.name for f in ARTIST_PAYLOAD.fields],
    "feature_records": [f.name for f in FEATURE_PAYLOAD.fields],
    "provider_matches": [f.name for f in PROVIDER_MATCH_PAYLOAD.fields],
    "provider_features": [f.name for f in PROVIDER_FEATURE_PAYLOAD.fields],
    "listener_profiles": [f.name for f in PROFILE_PAYLOAD.fields],
}


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema.

    The explicit schema fixes types up front (no inference pass over the data)
    and lets Catalyst prune columns and push filters into the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Landed:
    """Lazy accessors for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_landed(self.spark, self.tables_dir, name)
        raise AttributeError(name)
