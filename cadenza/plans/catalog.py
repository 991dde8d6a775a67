"""Lazy silver and gold views over one folder of landed tables, or over bronze files.

Nothing here runs a job: each property returns the DataFrame plan, so a query
that needs, say, ``dim_tracks`` and ``dim_artists`` shares one definition of the
silver tables and Catalyst prunes whatever columns the query does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import cleaning, gold
from cadenza.sources.bronze import BronzeRecords
from cadenza.sources.landed import Landed


class Catalog:
    def __init__(self, spark: SparkSession, tables_dir: str | None = None, landed: Landed | BronzeRecords | None = None):
        self.spark = spark
        self.landed = landed or Landed(spark, tables_dir)

    @cached_property
    def silver_tracks(self) -> DataFrame:
        return cleaning.clean_tracks(self.landed.track_records)

    @cached_property
    def silver_artists(self) -> DataFrame:
        return cleaning.clean_artists(self.landed.artist_records)

    @cached_property
    def silver_audio_features(self) -> DataFrame:
        return cleaning.clean_audio_features(self.landed.feature_records)

    @cached_property
    def dim_tracks(self) -> DataFrame:
        return gold.dim_tracks(self.silver_tracks, self.silver_artists)

    @cached_property
    def dim_artists(self) -> DataFrame:
        return gold.dim_artists(self.silver_artists)

    @cached_property
    def fact_audio_features(self) -> DataFrame:
        return gold.fact_audio_features(self.silver_audio_features, self.silver_tracks)
