"""Tables that remember: the change history of tracks, and silver tables by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ordering import first_per_key
from cadenza.operators import cleaning
from cadenza.operators.history import OBSERVATIONS, last_observations, observations, track_versions
from cadenza.sources.landed import ARRIVAL_ORDER
from cadenza.sources.passes import PassStore

FILES = "file_path string"


def add_to_history(track_records: DataFrame, store: PassStore) -> int:
    """Store what newly landed files say about tracks: the number of these files.

    A record that lands late can split any earlier version, so observations are stored and
    versions follow from them. Files that the store knows already are left out; a
    file counts as landed whole.
    """
    known = store.read("files", FILES)
    files = track_records.select("file_path").distinct().join(known, "file_path", "left_anti")
    name = store.new_pass()
    store.write(files, "files", name)
    new = store.spark.read.schema(FILES).parquet(store.folder("files", name))
    count = new.count()
    if count:
        store.write(observations(track_records.join(new, "file_path", "left_semi")), "observations", name)
        store.commit(name, files=count)
    return count


def read_history(store: PassStore) -> DataFrame:
    """Every version of every track, whatever the order in which its files were added."""
    return track_versions(last_observations(store.read("observations", OBSERVATIONS)))


#: Silver table -> landed table, its valid rows, and their silver columns.
DAILY = {
    "tracks": ("track_records", cleaning.valid_tracks, cleaning.project_tracks),
    "audio_features": ("feature_records", cleaning.valid_features, cleaning.project_features),
    "artists": ("artist_records", cleaning.valid_artists, cleaning.project_artists),
}


def _day():
    return F.to_date("fetched_at")


def clean_by_day(landed, table: str) -> DataFrame:
    """A silver table with ``day`` in front: each day's fetched records cleaned by themselves."""
    source, valid, project = DAILY[table]
    rows = valid(getattr(landed, source)).withColumn("day", _day())
    return project(first_per_key(rows, ["day", "id"], list(ARRIVAL_ORDER)), "day")


def days_with_records(landed, tables: list[str] = list(DAILY)) -> list[dt.date]:
    """Days on which records of the given silver tables were fetched, in order."""
    days = None
    for table in tables:
        part = getattr(landed, DAILY[table][0]).select(_day().alias("day"))
        days = part if days is None else days.union(part)
    return sorted(row["day"] for row in days.where("day IS NOT NULL").distinct().collect())


def rebuild_days(landed, store: PassStore, first: dt.date, last: dt.date) -> None:
    """Clean the records fetched from ``first`` to ``last`` anew, in place of all that is stored for these days.

    The rebuilt days take effect together, once all three tables are written.
    """
    name = store.new_pass()
    for table in DAILY:
        rows = clean_by_day(landed, table).where(F.col("day").between(F.lit(first), F.lit(last)))
        # Sorted by day, so that readers skip what they don't need, while a full day still spreads over many tasks.
        rows = rows.withColumn("run", F.lit(name)).repartitionByRange("day", rows.columns[1]).sortWithinPartitions("day")
        store.write(rows, table, name)
    store.commit(name, first=first, last=last)


def read_days(store: PassStore, table: str) -> DataFrame:
    """A stored daily table: for every day, what the last run over that day stored."""
    owner: dict[dt.date, str] = {}
    for commit in store.commits():
        first, last = (dt.date.fromisoformat(commit["facts"][c]) for c in ("first", "last"))
        owner |= {first + dt.timedelta(n): commit["pass"] for n in range((last - first).days + 1)}
    if not owner:
        raise ValueError("no days are stored yet")
    folders = [store.folder(table, name) for name in sorted(set(owner.values()))]
    rows = store.spark.read.parquet(*folders)
    current = store.spark.createDataFrame(list(owner.items()), "day date, run string")
    return rows.join(current, ["day", "run"], "left_semi").drop("run")
