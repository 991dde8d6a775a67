"""The whole refresh: ingest lands the catalog, silver cleans what was landed, gold is built from stored silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import contracts
from cadenza.operators.quality import QualityError
from cadenza.plans.catalog import Catalog
from cadenza.plans.ingest import run_ingest
from cadenza.plans.layers import SILVER_ORDER, run_gold, run_silver
from cadenza.session import join_path
from cadenza.sources.bronze import BronzeRecords
from cadenza.sources.landed import Landed
from cadenza.sources.passes import PassStore
from cadenza.sources.tables import read_table


def refresh_catalog(spark: SparkSession, landed: Landed, store: PassStore, run_time: dt.datetime,
                    manifest: DataFrame | None = None) -> DataFrame:
    """Refresh all stored tables and return the stored track dimension, with ``has_features``.

    Each stage reads only what the one before it stored. Silver rows that break their
    contract go to quarantine. Silver and gold tables are versions under ``layers``: the
    new version counts once all of it has passed its gates, and until then the
    last one stays in use; a closed gate raises. The results of the declared data tests
    are stored beside the gold tables. If nothing has been landed since the
    last version, that one is returned.
    """
    run_ingest(spark, landed, store, run_time, manifest)
    layers = PassStore(spark, join_path(store.root, "layers"))
    newest, current = store.last(), layers.last()
    if newest is None:
        return _stored_tracks(spark, None)
    if current is None or current["facts"]["landed"] != newest["pass"]:
        version = layers.new_pass()
        _build(spark, store, layers.folder("silver", version), layers.folder("gold", version))
        layers.commit(version, landed=newest["pass"])
        current = layers.last()
    return _stored_tracks(spark, layers.folder("gold", current["pass"]))


def _build(spark: SparkSession, store: PassStore, silver: str, gold: str) -> None:
    status, details = run_silver(Catalog(spark, landed=BronzeRecords(store, catalog_only=True)), silver, quarantine=True)
    _require(status, {name: found["failures"] for name, found in details.items()})
    written = {row["table_name"] for row in status.collect() if row["status"] == "written"}
    tables = [spark.read.parquet(join_path(silver, name)) if name in written else None for name, _, _ in SILVER_ORDER]
    tracks, features, artists = tables
    status, _ = run_gold(spark, tracks, artists, features, gold, database=None)
    _require(status, {})


def _require(status: DataFrame, failures: dict[str, list[str]]) -> None:
    failed = [row["table_name"] for row in status.collect() if row["status"] in ("failed", "blocked")]
    if failed:
        raise QualityError(f"not stored: {', '.join(failed)}; {failures}")


def _stored_tracks(spark: SparkSession, gold: str | None) -> DataFrame:
    tables = [spark.createDataFrame([], contract.struct_type()) if gold is None else
              read_table(spark, join_path(gold, name), contract.struct_type(), optional=True)
              for name, contract in (("dim_tracks", contracts.GOLD_DIM_TRACKS), ("fact_audio_features", contracts.GOLD_FACT_AUDIO_FEATURES))]
    featured = tables[1].select("track_id", F.lit(True).alias("has_features"))
    return tables[0].join(featured, "track_id", "left").withColumn("has_features", F.coalesce("has_features", F.lit(False)))
