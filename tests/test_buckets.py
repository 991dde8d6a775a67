import os

import pytest

from cadenza.sources.buckets import BucketTable

SCHEMA = "id string, at int, value string"


def files(root):
    return sorted(os.path.relpath(os.path.join(d, f), root) for d, _, names in os.walk(root / "rows") for f in names if f.endswith(".parquet"))


def stored(table):
    return sorted(map(tuple, table.read().select("id", "at", "value").collect()))


def test_upserts_rewrite_only_changed_buckets(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), "id", ["at"], buckets=8)
    assert table.read() is None and table.update(spark.createDataFrame([], SCHEMA)) == 0
    rows = [(f"k{i}", 5, "old") for i in range(50)]
    assert table.update(spark.createDataFrame([*rows, ("k1", 6, "later")], SCHEMA)) == 8
    assert stored(table) == sorted(rows)
    before = files(tmp_path)
    # the same and later records change nothing, so nothing is written
    assert table.update(spark.createDataFrame([*rows, ("k2", 9, "later")], SCHEMA)) == 0
    assert files(tmp_path) == before
    counts = []
    for at in (4, 3, 2, 1):
        assert table.update(spark.createDataFrame([("k3", at, "new")], SCHEMA)) == 1
        counts.append(len(files(tmp_path)))
    assert stored(table) == sorted([r for r in rows if r[0] != "k3"] + [("k3", 1, "new")])
    assert counts == [len(before) + 1] * 4


def test_interrupted_update_changes_nothing(spark, tmp_path, monkeypatch):
    table = BucketTable(spark, str(tmp_path), "id", ["at"], buckets=2)
    table.update(spark.createDataFrame([("a", 2, "x"), ("b", 2, "x")], SCHEMA))
    new = spark.createDataFrame([("a", 1, "y")], SCHEMA)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    from pyspark.sql import DataFrameWriter
    monkeypatch.setattr(DataFrameWriter, "json", stop)
    with pytest.raises(KeyboardInterrupt):
        table.update(new)
    monkeypatch.undo()
    assert stored(table) == [("a", 2, "x"), ("b", 2, "x")]
    table.update(new)
    table.update(new)
    assert stored(table) == [("a", 1, "y"), ("b", 2, "x")]
