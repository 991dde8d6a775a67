"""Data contracts of the silver and gold tables.

A contract is a closed column list: each column has a Spark type, may be
required (never null; NaN counts as null) and may carry inclusive bounds.
Columns the contract does not name are errors; an absent optional column passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    required: bool = False
    lo: float | None = None
    hi: float | None = None


@dataclass(frozen=True)
class Contract:
    name: str
    layer: str
    key: str
    columns: tuple[Column, ...]
    version: str = "1.0.0"
    quality_required: tuple[str, ...] = field(default=())

    @property
    def registry_key(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def struct_type(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, SPARK_TYPES[c.dtype]) for c in self.columns])


def _unit(name: str, required: bool = False) -> Column:
    return Column(name, "double", required, 0.0, 1.0)


SILVER_TRACKS = Contract("tracks", "silver", "track_id", (
    Column("track_id", "string", True),
    Column("name", "string", True),
    Column("popularity", "int", True, 0, 100),
    Column("duration_ms", "bigint", False, 0, None),
    Column("explicit", "boolean"),
    Column("primary_artist_id", "string"),
    Column("primary_artist_name", "string"),
    Column("album_id", "string"),
    Column("album_name", "string"),
    Column("release_date", "timestamp_ntz"),
), quality_required=("track_id", "name", "popularity"))

SILVER_AUDIO_FEATURES = Contract("audio_features", "silver", "track_id", (
    Column("track_id", "string", True),
    _unit("danceability", True),
    _unit("energy", True),
    _unit("key"),
    _unit("loudness"),
    Column("mode", "int", False, 0, 1),
    _unit("speechiness"),
    _unit("acousticness"),
    _unit("instrumentalness"),
    _unit("liveness"),
    _unit("valence"),
    _unit("tempo", True),
    Column("duration_ms", "bigint", False, 0, None),
    _unit("time_signature"),
), quality_required=("track_id", "danceability", "energy", "tempo"))

SILVER_ARTISTS = Contract("artists", "silver", "artist_id", (
    Column("artist_id", "string", True),
    Column("name", "string", True),
    Column("popularity", "int", True, 0, 100),
    Column("followers", "bigint", False, 0, None),
    Column("genres", "string", True),
    Column("primary_genre", "string", True),
), quality_required=("artist_id", "name", "popularity"))

GOLD_DIM_TRACKS = Contract("dim_tracks", "gold", "track_id", (
    Column("track_id", "string", True),
    Column("name", "string", True),
    Column("track_popularity", "int", False, 0, 100),
    Column("duration_ms", "bigint", False, 0, None),
    Column("explicit", "boolean"),
    Column("primary_artist_id", "string"),
    Column("primary_artist_name", "string"),
    Column("album_id", "string"),
    Column("album_name", "string"),
    Column("release_date", "timestamp_ntz"),
    Column("primary_genre", "string", True),
    _unit("composite_popularity", True),
), quality_required=("track_id", "name", "composite_popularity"))

GOLD_DIM_ARTISTS = Contract("dim_artists", "gold", "artist_id", (
    Column("artist_id", "string", True),
    Column("artist_name", "string", True),
    Column("popularity", "int", False, 0, 100),
    Column("followers", "bigint", False, 0, None),
    Column("genres", "string"),
    Column("primary_genre", "string", True),
), quality_required=("artist_id", "artist_name"))

GOLD_FACT_AUDIO_FEATURES = Contract("fact_audio_features", "gold", "track_id", (
    Column("track_id", "string", True),
    Column("primary_artist_id", "string", True),
    Column("album_id", "string", True),
    _unit("danceability", True),
    _unit("energy", True),
    _unit("valence"),
    _unit("tempo", True),
    _unit("key"),
    _unit("loudness"),
    _unit("time_signature"),
    _unit("speechiness"),
    _unit("acousticness"),
    _unit("instrumentalness"),
    _unit("liveness"),
    Column("mode", "int", False, 0, 1),
    Column("duration_ms", "bigint", False, 0, None),
), quality_required=("track_id", "danceability", "energy"))

REGISTRY: dict[str, Contract] = {c.registry_key: c for c in (
    SILVER_TRACKS, SILVER_AUDIO_FEATURES, SILVER_ARTISTS,
    GOLD_DIM_TRACKS, GOLD_DIM_ARTISTS, GOLD_FACT_AUDIO_FEATURES)}


def get_contract(layer: str, name: str) -> Contract:
    return REGISTRY[f"{layer}/{name}"]
