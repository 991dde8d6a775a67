"""Quality reports, contract validation, quarantine lists and schema drift over
the silver tables of one catalog (plus the gold tables for drift)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza import contracts
from cadenza.operators import quality
from cadenza.operators.cleaning import CLEAN_ARTISTS_SQL, CLEAN_AUDIO_FEATURES_SQL, CLEAN_TRACKS_SQL
from cadenza.plans.catalog import Catalog
from cadenza.session import join_path

SILVER_CONTRACTS = [
    ("tracks", contracts.SILVER_TRACKS),
    ("audio_features", contracts.SILVER_AUDIO_FEATURES),
    ("artists", contracts.SILVER_ARTISTS),
]


def silver_tables(cat: Catalog) -> dict[str, DataFrame]:
    return {"tracks": cat.silver_tracks, "audio_features": cat.silver_audio_features,
            "artists": cat.silver_artists}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(cat: Catalog) -> DataFrame:
    return quality.null_counts(cat.silver_tracks, ["track_id", "name", "popularity"])


NULL_COUNTS_SQL = f"""
WITH t AS ({CLEAN_TRACKS_SQL})
SELECT * FROM (
  SELECT 'track_id' AS column_name, count(*) FILTER (WHERE track_id IS NULL) AS nulls FROM t
  UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM t
  UNION ALL SELECT 'popularity', count(*) FILTER (WHERE popularity IS NULL) FROM t
) WHERE nulls > 0
"""


def duplicate_count(cat: Catalog) -> DataFrame:
    return quality.duplicate_count(cat.landed.track_records, ["id"])


DUPLICATE_COUNT_SQL = """
SELECT count(*) - count(DISTINCT id) - CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END
       AS duplicates
FROM track_records
"""


def quality_reports(cat: Catalog) -> DataFrame:
    tables = silver_tables(cat)
    return _union([quality.contract_quality_report(tables[name], contract, name)
                   for name, contract in SILVER_CONTRACTS])


def _quality_sql(name: str, sql: str, required: list[str], key: str) -> str:
    entries = ", ".join(
        f"{{'k': '{c}', 'v': count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c not in ('track_id', 'artist_id', 'name') and name == 'audio_features' else ''})}}"
        for c in required)
    return (f"SELECT '{name}' AS table_name, count(*) AS row_count, "
            f"map_from_entries(list_filter([{entries}], lambda e: e.v > 0)) AS null_counts, "
            f"count(*) - count(DISTINCT {key}) - CASE WHEN count(*) FILTER (WHERE {key} IS NULL) > 0 THEN 1 ELSE 0 END AS duplicates, "
            f"CAST([] AS VARCHAR[]) AS missing FROM ({sql})")


QUALITY_REPORT_SQL = "SELECT *, row_count > 0 AND cardinality(null_counts) = 0 AND duplicates = 0 AND len(missing) = 0 AS passed FROM (" + "\nUNION ALL\n".join([
    _quality_sql("tracks", CLEAN_TRACKS_SQL, ["track_id", "name", "popularity"], "track_id"),
    _quality_sql("audio_features", CLEAN_AUDIO_FEATURES_SQL, ["track_id", "danceability", "energy", "tempo"], "track_id"),
    _quality_sql("artists", CLEAN_ARTISTS_SQL, ["artist_id", "name", "popularity"], "artist_id"),
]) + ")"


def validate_contracts(cat: Catalog) -> DataFrame:
    tables = silver_tables(cat)
    return _union([quality.validate_contract(tables[name], contract, name) for name, contract in SILVER_CONTRACTS])


def contract_violations(cat: Catalog) -> DataFrame:
    tables = silver_tables(cat)
    return _union([quality.contract_violations(tables[name], contract, name)
                   for name, contract in SILVER_CONTRACTS])


def _violation_sql(name: str, sql: str, contract: contracts.Contract) -> list[str]:
    parts = []
    for c in contract.columns:
        if c.required:
            nan = f" OR isnan({c.name})" if c.dtype == "double" else ""
            parts.append(f"SELECT '{name}' AS table_name, CAST({contract.key} AS VARCHAR) AS id, "
                         f"'{c.name}' AS column_name, 'required' AS rule, CAST(NULL AS VARCHAR) AS value "
                         f"FROM ({sql}) WHERE {c.name} IS NULL{nan}")
        if c.lo is not None or c.hi is not None:
            conds = []
            if c.lo is not None:
                conds.append(f"{c.name} < {c.lo}")
            if c.hi is not None:
                conds.append(f"{c.name} > {c.hi}")
            parts.append(f"SELECT '{name}', CAST({contract.key} AS VARCHAR), '{c.name}', 'range', "
                         f"CAST({c.name} AS VARCHAR) FROM ({sql}) WHERE {c.name} IS NOT NULL AND "
                         f"({' OR '.join(conds)})")
    return parts


_SILVER_SQL = {"tracks": CLEAN_TRACKS_SQL, "audio_features": CLEAN_AUDIO_FEATURES_SQL,
               "artists": CLEAN_ARTISTS_SQL}

CONTRACT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    p for name, contract in SILVER_CONTRACTS for p in _violation_sql(name, _SILVER_SQL[name], contract))

VALIDATE_CONTRACT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM ({_SILVER_SQL[name]})) AS total,
       count(DISTINCT id) AS invalid,
       coalesce((SELECT list(id ORDER BY id) FROM (SELECT DISTINCT id FROM v_{name} ORDER BY id LIMIT 10)),
                CAST([] AS VARCHAR[])) AS samples
FROM v_{name}""".replace(f"FROM v_{name}", f"FROM (SELECT id FROM ({CONTRACT_VIOLATIONS_SQL}) WHERE table_name = '{name}')")
    for name, _ in SILVER_CONTRACTS)


STORED_CONTRACTS = {**dict(SILVER_CONTRACTS), "dim_tracks": contracts.GOLD_DIM_TRACKS,
                    "dim_artists": contracts.GOLD_DIM_ARTISTS, "fact_audio_features": contracts.GOLD_FACT_AUDIO_FEATURES}


def store_tables(cat: Catalog, folder: str) -> None:
    """Write every silver and gold table to ``folder``, whether or not it would pass its gate."""
    gold = {name: getattr(cat, name) for name in ("dim_tracks", "dim_artists", "fact_audio_features")}
    for name, df in (silver_tables(cat) | gold).items():
        df.write.mode("overwrite").parquet(join_path(folder, name))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How the silver and gold tables stored in ``folder`` differ from their contracts."""
    return quality.schema_differences(spark, {
        name: (spark.read.parquet(join_path(folder, name)).schema, contract)
        for name, contract in STORED_CONTRACTS.items()})
