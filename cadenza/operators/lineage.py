"""What became of every landed record, and whether landing itself went as it should."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza import contracts
from cadenza.functions.ordering import first_per_key
from cadenza.operators import cleaning
from cadenza.operators.ingest import landing_time
from cadenza.operators.quality import breaks_contract

CLEANED = {
    "tracks": ("track_records", cleaning.valid_tracks, cleaning.project_tracks, contracts.SILVER_TRACKS),
    "audio_features": ("feature_records", cleaning.valid_features, cleaning.project_features, contracts.SILVER_AUDIO_FEATURES),
    "artists": ("artist_records", cleaning.valid_artists, cleaning.project_artists, contracts.SILVER_ARTISTS),
}


def file_lineage(landed) -> DataFrame:
    """Per silver table and raw file, its landed rows by fate; every row has exactly one.

    ``invalid`` rows lack an id or a required value, ``superseded`` ones lose to an
    earlier row of the same id, ``violating`` ones are kept by cleaning but break the
    contract, and ``stored`` ones are fine. Only counts per file are shuffled, besides
    what finding the first row of each id takes.
    """
    out = None
    for table, (source, valid, project, contract) in CLEANED.items():
        records = getattr(landed, source)
        usable = project(valid(records), "file_path", "pos")
        kept = first_per_key(usable, [contract.key], ["file_path", "pos"])
        broken = breaks_contract(kept.drop("file_path", "pos"), contract)
        one, none = F.lit(1), F.lit(0)
        parts = [records.select("file_path", one.alias("records"), none.alias("valid"), none.alias("violating"), none.alias("stored")),
                 usable.select("file_path", none, one, none, none),
                 kept.select("file_path", none, none, broken.cast("int"), (~broken).cast("int"))]
        counts = parts[0].union(parts[1]).union(parts[2]).groupBy(F.lit(table).alias("table_name"), "file_path").agg(
            *[F.sum(c).alias(c) for c in ("records", "valid", "violating", "stored")])
        fates = counts.select("table_name", "file_path", "records", (F.col("records") - F.col("valid")).alias("invalid"),
                              (F.col("valid") - F.col("violating") - F.col("stored")).alias("superseded"), "violating", "stored")
        out = fates if out is None else out.union(fates)
    return out


LONGEST_GAP_HOURS = 26


def landing_alerts(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    """Landing days on which a data type had over a fifth fewer records than on its last day, or came late.

    ``sources`` pairs each landed table with its data-type column or a fixed name. Each day is compared with
    the latest earlier one that has records. ``gap_hours`` lies between that day's last file
    and this day's first; above LONGEST_GAP_HOURS a run was missed.
    """
    days = None
    for rows, kind in sources:
        data_type = F.col(kind) if kind in rows.columns else F.lit(kind)
        at = landing_time(F.col("file_path"))
        part = rows.select(data_type.alias("data_type"), at.alias("at")).where("at IS NOT NULL").groupBy(
            "data_type", F.to_date("at").alias("day")).agg(F.count("*").alias("records"), F.min("at").alias("first"), F.max("at").alias("last"))
        days = part if days is None else days.union(part)
    days = days.groupBy("data_type", "day").agg(F.sum("records").alias("records"), F.min("first").alias("first"), F.max("last").alias("last"))
    before = Window.partitionBy("data_type").orderBy("day")
    gap = (F.unix_timestamp("first") - F.unix_timestamp(F.lag("last").over(before))) / 3600
    compared = days.withColumns({"previous_records": F.lag("records").over(before), "gap_hours": gap}).where("previous_records IS NOT NULL")
    return compared.select("data_type", "day", "records", "previous_records", (5 * F.col("records") < 4 * F.col("previous_records")).alias("volume_drop"),
                           "gap_hours", (F.col("gap_hours") > LONGEST_GAP_HOURS).alias("missed_run")).where("volume_drop OR missed_run")


LANDING_ALERTS_SQL = r"""
WITH r AS (
  SELECT data_type, file_path FROM track_records UNION ALL SELECT data_type, file_path FROM artist_records
  UNION ALL SELECT 'audio_features', file_path FROM feature_records UNION ALL SELECT 'provider_lookup', file_path FROM provider_matches
  UNION ALL SELECT 'provider_features', file_path FROM provider_features UNION ALL SELECT 'user_profile', file_path FROM listener_profiles),
t AS (SELECT data_type, strptime(regexp_extract(file_path, '(\d{8}T\d{6}Z)\.json$', 1), '%Y%m%dT%H%M%SZ')::TIMESTAMP AS l FROM r),
d AS (SELECT data_type, l::DATE AS day, count(*) AS records, min(l) AS a, max(l) AS z FROM t GROUP BY ALL),
p AS (SELECT *, lag(records) OVER w AS previous_records, date_diff('second', lag(z) OVER w, a) / 3600 AS gap_hours
      FROM d WINDOW w AS (PARTITION BY data_type ORDER BY day))
SELECT data_type, day, records, previous_records, 5 * records < 4 * previous_records AS volume_drop, gap_hours, gap_hours > 26 AS missed_run
FROM p WHERE previous_records IS NOT NULL AND (5 * records < 4 * previous_records OR gap_hours > 26)
"""
