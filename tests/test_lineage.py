import collections

import pytest

from cadenza import jobs
from cadenza.operators import gold, lineage
from tests.compare import assert_same, duck_for


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same(jobs.landing_alerts(spark, folder), duck_for(folder), lineage.LANDING_ALERTS_SQL)
    assert_same(jobs.fact_user_top_tracks(spark, folder), duck_for(folder), gold.FACT_USER_TOP_TRACKS_SQL)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_every_row_has_one_fate(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = jobs.file_lineage(spark, folder).collect()
    records = dict(duck_for(folder).execute("SELECT file_path, count(*) FROM track_records GROUP BY 1").fetchall())
    assert {r.file_path: r.records for r in rows if r.table_name == "tracks"} == records
    totals = collections.Counter()
    for r in rows:
        fates = r.invalid, r.superseded, r.violating, r.stored
        assert min(fates) >= 0 and sum(fates) == r.records
        totals[r.table_name, "invalid"] += r.violating
        totals[r.table_name, "total"] += r.violating + r.stored
    for r in jobs.validate_contract(spark, folder).collect():
        assert (totals[r.table_name, "total"], totals[r.table_name, "invalid"]) == (r.total, r.invalid)


def test_alerts_at_their_borders(spark):
    def landed(day, hour, records):
        return [(f"x/x_202603{day:02d}T{hour:02d}0000Z.json",)] * records

    rows = landed(1, 0, 10) + landed(2, 2, 8) + landed(3, 5, 6) + landed(9, 5, 6)
    found = lineage.landing_alerts([(spark.createDataFrame(rows, "file_path string"), "x")]).orderBy("day").collect()
    assert [(r.day.day, r.volume_drop, r.gap_hours, r.missed_run) for r in found] == [(3, True, 27.0, True), (9, False, 144.0, True)]
