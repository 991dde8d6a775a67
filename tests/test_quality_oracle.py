"""Quality, contract and data-test queries against DuckDB SQL."""

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.plans import checks, data_tests
from cadenza.plans.catalog import Catalog
from tests.compare import assert_same

CASES = [
    ("null_counts", jobs.null_counts, checks.NULL_COUNTS_SQL),
    ("duplicate_count", jobs.duplicate_count, checks.DUPLICATE_COUNT_SQL),
    ("quality_report", jobs.quality_report, checks.QUALITY_REPORT_SQL),
    ("validate_contract", jobs.validate_contract, checks.VALIDATE_CONTRACT_SQL),
    ("contract_violations", jobs.contract_violations, checks.CONTRACT_VIOLATIONS_SQL),
    ("test_unique", jobs.test_unique, data_tests.TEST_UNIQUE_SQL),
    ("test_not_null", jobs.test_not_null, data_tests.TEST_NOT_NULL_SQL),
    ("test_accepted_range", jobs.test_accepted_range, data_tests.TEST_ACCEPTED_RANGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck001, name, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, name, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_schema_drift_empty_for_built_tables(spark, sf001):
    assert jobs.schema_drift(spark, sf001).count() == 0


def test_schema_drift_finds_changed_stored_tables(spark, sf001, tmp_path):
    folder = str(tmp_path)
    checks.store_tables(Catalog(spark, sf001), folder)
    artists = spark.read.parquet(f"{folder}/artists")
    changed = artists.withColumn("popularity", F.col("popularity").cast("string")).drop("name").withColumn("note", F.lit("x"))
    changed.checkpoint().write.mode("overwrite").parquet(f"{folder}/artists")
    got = {(r["table_name"], r["column_name"], r["issue"]) for r in checks.schema_drift(spark, folder).collect()}
    assert got == {("artists", "popularity", "retyped"), ("artists", "name", "missing"), ("artists", "note", "extra")}


def test_test_suite_reports_every_declared_check(spark, sf001):
    rows = jobs.test_suite(spark, sf001).collect()
    assert len(rows) == 37
    assert {r["test"] for r in rows} == {"unique", "not_null", "accepted_range"}
