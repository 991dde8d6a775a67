"""Layer jobs: bronze -> silver and silver -> gold, each table gated before it is written.

A gated table is checkpointed first, so the rows that pass the checks are
exactly the rows written, and the checks and the write do not recompute the
cleaning.  A failing gate writes nothing, so the table's previous version stays
as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import contracts
from cadenza.operators import gold, quality
from cadenza.plans import data_tests
from cadenza.plans.catalog import Catalog
from cadenza.session import ensure_checkpoint_dir, join_path

RUN_SCHEMA = "table_name string, status string, rows bigint"

SILVER_ORDER = [
    ("tracks", "track_records", contracts.SILVER_TRACKS),
    ("audio_features", "feature_records", contracts.SILVER_AUDIO_FEATURES),
    ("artists", "artist_records", contracts.SILVER_ARTISTS),
]


def _gate(df: DataFrame, contract: contracts.Contract, table_name: str, validate: bool) -> tuple[bool, dict]:
    report = quality.contract_quality_report(df, contract, table_name).collect()[0]
    failures = quality.failures_of(report)
    info = {"report": report.asDict(), "failures": failures}
    if validate:
        v = quality.validate_contract(df, contract, table_name).collect()[0]
        info["validation"] = v.asDict()
        if v["invalid"]:
            failures.append(f"{v['invalid']} rows break the contract, e.g. {list(v['samples'])}")
    return not failures, info


def run_silver(cat: Catalog, silver_dir: str, quarantine: bool = False) -> tuple[DataFrame, dict]:
    """Clean, gate and overwrite the three silver tables in order.

    A type without landed rows is skipped; the first failing table is not
    written and blocks the rest; tables written before it stay written.
    The quality reports of the checked tables are stored beside them, as
    ``quality_reports``.  With ``quarantine``, rows that break the contract go to
    ``quarantine/<table>`` first, and only the rest is checked and written.
    Returns the status rows and the per-table details.
    """
    spark = cat.spark
    ensure_checkpoint_dir(spark)
    builders = {"tracks": lambda: cat.silver_tracks, "audio_features": lambda: cat.silver_audio_features,
                "artists": lambda: cat.silver_artists}
    rows, details, blocked = [], {}, False
    for name, source, contract in SILVER_ORDER:
        if blocked:
            rows.append((name, "blocked", None))
            continue
        if getattr(cat.landed, source).limit(1).count() == 0:
            rows.append((name, "skipped", None))
            continue
        cleaned = builders[name]().checkpoint(eager=True)
        if quarantine:
            bad = quality.breaks_contract(cleaned, contract)
            cleaned.where(bad).write.mode("overwrite").parquet(join_path(silver_dir, "quarantine", name))
            cleaned = cleaned.where(~bad)
        count = cleaned.count()
        ok, info = _gate(cleaned, contract, name, validate=True)
        details[name] = info
        if ok:
            cleaned.write.mode("overwrite").parquet(join_path(silver_dir, name))
            rows.append((name, "written", count))
        else:
            rows.append((name, "failed", count))
            blocked = True
    spark.createDataFrame([d["report"] for d in details.values()], quality.QUALITY_SCHEMA).write.mode("overwrite").parquet(
        join_path(silver_dir, "quality_reports"))
    return spark.createDataFrame(rows, RUN_SCHEMA), details


GOLD_TABLES = [
    ("dim_tracks", contracts.GOLD_DIM_TRACKS),
    ("dim_artists", contracts.GOLD_DIM_ARTISTS),
    ("fact_audio_features", contracts.GOLD_FACT_AUDIO_FEATURES),
]


def run_gold(spark: SparkSession, tracks: DataFrame | None, artists: DataFrame | None,
             features: DataFrame | None, gold_dir: str, database: str | None = "gold") -> tuple[DataFrame, DataFrame | None]:
    """Build, gate and write the gold tables; run the declared tests on what was written.

    With no silver tracks nothing is built.  A missing optional input (artists
    or features) skips its table.  Gold tables are written as Parquet and, when
    ``database`` is given, registered as named tables pointing at that Parquet.
    Returns the status rows and the test results (None when nothing was written).
    """
    ensure_checkpoint_dir(spark)
    if tracks is None or tracks.limit(1).count() == 0:
        return spark.createDataFrame([(n, "skipped", None) for n, _ in GOLD_TABLES], RUN_SCHEMA), None
    # Each silver input feeds several gold tables (and the median subquery of
    # the track dimension); checkpointing computes each one once.
    tracks = tracks.checkpoint(eager=True)
    artists = artists.checkpoint(eager=True) if artists is not None else None
    features = features.checkpoint(eager=True) if features is not None else None
    has_artists = artists is not None and artists.limit(1).count() > 0
    has_features = features is not None and features.limit(1).count() > 0
    built = {
        "dim_tracks": gold.dim_tracks(tracks, artists if has_artists else None),
        "dim_artists": gold.dim_artists(artists) if has_artists else None,
        "fact_audio_features": gold.fact_audio_features(features, tracks) if has_features else None,
    }
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows, written = [], {}
    for name, contract in GOLD_TABLES:
        df = built[name]
        if df is None:
            rows.append((name, "skipped", None))
            continue
        df = df.checkpoint(eager=True)
        count = df.count()
        ok, _ = _gate(df, contract, name, validate=False)
        if not ok:
            rows.append((name, "failed", count))
            continue
        path = join_path(gold_dir, name)
        writer = df.write.mode("overwrite").option("path", path)
        if database:
            writer.format("parquet").saveAsTable(f"{database}.{name}")
        else:
            df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
        rows.append((name, "written", count))
    tests = None
    if written:
        tests = written_table_tests(written)
        tests.write.mode("overwrite").parquet(join_path(gold_dir, "_tests"))
    return spark.createDataFrame(rows, RUN_SCHEMA), tests


def written_table_tests(written: dict[str, DataFrame]) -> DataFrame:
    """Declared gold tests over the tables as read back from storage."""
    parts = []
    for model, (unique_cols, not_null_cols, bounds) in data_tests.DECLARED_TESTS.items():
        if model not in written:
            continue
        df = written[model]
        for c in unique_cols:
            dups = quality.unique_failures(df, model, c).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("f"))
            parts.append(dups.select(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                                     F.lit("unique").alias("test"), F.col("f").cast("bigint").alias("failures")))
        parts.append(quality.not_null_counts(df, model, not_null_cols).withColumn("test", F.lit("not_null"))
                     .select("model", "column_name", "test", "failures"))
        if bounds:
            parts.append(quality.range_failure_counts(df, model, bounds).withColumn("test", F.lit("accepted_range"))
                         .select("model", "column_name", "test", "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
