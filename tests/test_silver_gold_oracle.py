"""Silver and gold queries against independent DuckDB SQL over the landed tables."""

import pytest

from cadenza import jobs
from cadenza.operators import cleaning, gold
from tests.compare import assert_same

CASES = [
    ("read_bronze", jobs.read_bronze, cleaning.READ_BRONZE_SQL),
    ("parse_release_date", jobs.parse_release_date, cleaning.PARSE_RELEASE_DATE_SQL),
    ("clean_tracks", jobs.clean_tracks, cleaning.CLEAN_TRACKS_SQL),
    ("clean_artists", jobs.clean_artists, cleaning.CLEAN_ARTISTS_SQL),
    ("clean_audio_features", jobs.clean_audio_features, cleaning.CLEAN_AUDIO_FEATURES_SQL),
    ("cleaning_stats", jobs.cleaning_stats, cleaning.CLEANING_STATS_SQL),
    ("tag_categories", jobs.tag_categories, cleaning.TAG_CATEGORIES_SQL),
    ("dim_tracks", jobs.dim_tracks, gold.DIM_TRACKS_SQL),
    ("dim_artists", jobs.dim_artists, gold.DIM_ARTISTS_SQL),
    ("fact_audio_features", jobs.fact_audio_features, gold.FACT_AUDIO_FEATURES_SQL),
    ("fact_audio_features_left", jobs.fact_audio_features_left, gold.FACT_AUDIO_FEATURES_LEFT_SQL),
    ("genre_popularity", jobs.genre_popularity, gold.GENRE_POPULARITY_SQL),
    ("genre_counts", jobs.genre_counts, gold.GENRE_COUNTS_SQL),
    ("catalog_totals", jobs.catalog_totals, gold.CATALOG_TOTALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck001, name, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, name, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
