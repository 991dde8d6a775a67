"""Physical-plan guards: no row-at-a-time Python, no cartesian products, and
filters and column pruning reach the Parquet scans."""

import pytest

from cadenza import jobs

# Queries whose plans are built lazily from the landed tables.
LAZY = ["read_bronze", "clean_tracks", "clean_artists", "clean_audio_features", "cleaning_stats",
        "dim_tracks", "dim_artists", "fact_audio_features", "genre_popularity", "quality_report",
        "validate_contract", "test_suite", "feature_histogram", "content_vectors", "merge_artists",
        "seed_genres", "expand_catalog", "merge_tracks", "new_ids", "artist_worklist", "resolve_features",
        "approx_distinct_tracks_per_genre", "approx_feature_quantiles", "data_freshness", "similar_tracks",
        "content_scores", "user_item_scores"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_rows_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(jobs.clean_tracks(spark, sf001))
    assert "PushedFilters: [IsNotNull(id), Not(EqualTo(id,)), IsNotNull(name)]" in plan
    assert "seed_genre" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_content_vectors_do_not_clean_the_landed_tables_again(spark, sf001):
    assert "FileScan" not in _plan(jobs.content_vectors(spark, sf001))


def test_first_record_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.clean_tracks(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_genre_coverage_joins_nothing_pairwise(spark):
    from cadenza.operators import recommend as rec
    enriched = spark.createDataFrame([("pop",), ("rock",)], "primary_genre string")
    dim = spark.createDataFrame([("pop",), ("jazz",)], "primary_genre string")
    plan = _plan(rec.genre_coverage(enriched, dim))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan
    # one shuffle on the genre, after a partial aggregate
    assert "partial_sum" in plan
