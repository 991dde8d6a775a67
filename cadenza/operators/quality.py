"""Data-quality checks, contract validation and the declared data tests.

Every check is a single aggregate over the table (or one ``groupBy`` for
uniqueness), so a table is scanned once per check family whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.contracts import Contract


class QualityError(RuntimeError):
    """Raised by the quality gate before a failing table is written."""


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def is_missing(df: DataFrame, c: str) -> SparkColumn:
    """Null, or NaN for floating-point columns."""
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_double(df, c) else col.isNull()


NULL_COUNTS_SCHEMA = "column_name string, nulls bigint"


def null_counts(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Nulls per required column; only columns with at least one null, absent ones skipped."""
    present = [c for c in required if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], NULL_COUNTS_SCHEMA)
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in present])
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls")) for c in present
    ])).alias("s")).select("s.*")
    return long.where(F.col("nulls") > 0)


def _distinct_keys(keys: Sequence[str]) -> SparkColumn:
    # A struct is never null itself, so rows whose key fields are all null
    # collapse into one distinct value, as the check requires.
    return F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows beyond the first per key, null keys equal to each other; one row."""
    present = [k for k in keys if k in df.columns]
    if not present:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("duplicates"))
    return df.agg((F.count(F.lit(1)) - _distinct_keys(present)).cast("bigint").alias("duplicates"))


def missing_columns(df: DataFrame, expected: Sequence[str]) -> list[str]:
    """``Missing column: c`` per expected column absent from the table."""
    return [f"Missing column: {c}" for c in expected if c not in df.columns]


QUALITY_SCHEMA = ("table_name string, row_count bigint, null_counts map<string,bigint>, "
                  "duplicates bigint, missing array<string>, passed boolean")


def quality_report(df: DataFrame, table_name: str, required: Sequence[str], keys: Sequence[str],
                   expected: Sequence[str] | None = None) -> DataFrame:
    """One quality record: row count, nulls in required columns, duplicate keys,
    missing columns and the verdict, computed in a single aggregate."""
    expected_cols = list(dict.fromkeys(list(expected or required) + list(keys)))
    missing = missing_columns(df, expected_cols)
    present_req = [c for c in required if c in df.columns]
    present_keys = [k for k in keys if k in df.columns]
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"_null_{i}") for i, c in enumerate(present_req)]
    if present_keys:
        aggs.append((F.count(F.lit(1)) - _distinct_keys(present_keys)).alias("duplicates"))
    else:
        aggs.append(F.lit(0).cast("bigint").alias("duplicates"))
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"_null_{i}").cast("bigint").alias("v"))
                        for i, c in enumerate(present_req)]) if present_req else \
        F.array().cast("array<struct<k:string,v:bigint>>")
    nonzero = F.filter(entries, lambda e: e["v"] > 0)
    missing_lit = F.array(*[F.lit(m) for m in missing]) if missing else F.array().cast("array<string>")
    return one.select(
        F.lit(table_name).alias("table_name"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.map_from_entries(nonzero).alias("null_counts"),
        F.col("duplicates").cast("bigint").alias("duplicates"),
        missing_lit.alias("missing"),
    ).withColumn("passed", (F.col("row_count") > 0) & (F.size("null_counts") == 0)
                 & (F.col("duplicates") == 0) & (F.size("missing") == 0))


def contract_quality_report(df: DataFrame, contract: Contract, table_name: str | None = None) -> DataFrame:
    return quality_report(df, table_name or contract.name, list(contract.quality_required), [contract.key])


def failures_of(report_row) -> list[str]:
    """Human-readable failures of one collected quality record."""
    out = []
    if report_row["row_count"] == 0:
        out.append("empty (0 rows)")
    if report_row["null_counts"]:
        out.append("nulls in required columns: " + ", ".join(
            f"{k}={v}" for k, v in sorted(report_row["null_counts"].items())))
    if report_row["duplicates"]:
        out.append(f"duplicate keys: {report_row['duplicates']}")
    out.extend(report_row["missing"] or [])
    return out


def assert_quality(report: DataFrame) -> dict:
    """Quality gate: collect the one-row report and raise if it failed."""
    row = report.collect()[0]
    failures = failures_of(row)
    if failures:
        raise QualityError(f"quality check failed for {row['table_name']}: " + "; ".join(failures))
    return row.asDict()


# --- contract validation ----------------------------------------------------------

def _checks(df: DataFrame, contract: Contract) -> list[tuple[str, str, SparkColumn, SparkColumn]]:
    """(column, rule, failed?, offending value as text) for every check of the contract."""
    out = []
    for c in contract.columns:
        if c.name not in df.columns:
            if c.required:
                out.append((c.name, "required", F.lit(True), F.lit(None).cast("string")))
            continue
        if c.required:
            out.append((c.name, "required", is_missing(df, c.name), F.lit(None).cast("string")))
        if c.lo is not None or c.hi is not None:
            col = F.col(c.name)
            cond = F.lit(False)
            if c.lo is not None:
                cond = cond | (col < F.lit(c.lo))
            if c.hi is not None:
                cond = cond | (col > F.lit(c.hi))
            bad = F.coalesce(col.isNotNull() & cond, F.lit(False))
            if _is_double(df, c.name):
                bad = bad & ~F.isnan(col)
            out.append((c.name, "range", bad, col.cast("string")))
    for extra in df.columns:
        if extra not in contract.names:
            out.append((extra, "extra", F.lit(True), F.col(extra).cast("string")))
    return out


VIOLATION_SCHEMA = "table_name string, id string, column_name string, rule string, value string"


def contract_violations(df: DataFrame, contract: Contract, table_name: str | None = None) -> DataFrame:
    """One row per (row, broken check): the quarantine list of a table."""
    checks = _checks(df, contract)
    if not checks:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    key = F.col(contract.key).cast("string") if contract.key in df.columns else F.lit(None).cast("string")
    failed = F.filter(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), cond.alias("bad"),
                 value.alias("value")) for col, rule, cond, value in checks
    ]), lambda s: s["bad"])
    return (df.select(key.alias("id"), F.explode(failed).alias("v"))
            .select(F.lit(table_name or contract.name).alias("table_name"), "id",
                    "v.column_name", "v.rule", "v.value"))


def breaks_contract(df: DataFrame, contract: Contract) -> SparkColumn:
    """Whether a row fails any check of the contract."""
    bad = F.lit(False)
    for _, _, failed, _ in _checks(df, contract):
        bad = bad | failed
    return bad


VALIDATION_SCHEMA = "table_name string, total bigint, invalid bigint, samples array<string>"
SAMPLE_SIZE = 10


def validate_contract(df: DataFrame, contract: Contract, table_name: str | None = None) -> DataFrame:
    """Exact total and invalid row counts, with the ten smallest invalid ids.

    The counts are one aggregate.  The samples come from a ``limit`` over an
    ordered projection, which Spark runs as a per-task top-10 followed by one
    merge of at most ten rows per task, never a sort of all invalid rows.
    """
    flagged = df.select(F.col(contract.key).cast("string").alias("id"), breaks_contract(df, contract).alias("bad"))
    counts = flagged.agg(F.count(F.lit(1)).alias("total"), F.count_if("bad").alias("invalid"),
                         F.lit(None).cast("string").alias("id"))
    samples = (flagged.where("bad").select("id").orderBy("id").limit(SAMPLE_SIZE)
               .select(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("invalid"), "id"))
    # At most eleven rows meet in this last aggregate.
    merged = counts.unionByName(samples).agg(
        F.sum("total").alias("total"), F.sum("invalid").alias("invalid"),
        F.array_sort(F.collect_list("id")).alias("samples"))
    return merged.select(F.lit(table_name or contract.name).alias("table_name"),
                         F.col("total").cast("bigint"), F.col("invalid").cast("bigint"), "samples")


# --- declared data tests ---------------------------------------------------------

TEST_RESULT_SCHEMA = "model string, column_name string, failures bigint, passed boolean"


def unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """Each non-null value occurring more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), F.col("occurrences").cast("bigint")))


def not_null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """Null rows per checked column, in one aggregate."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _test_rows(one, model, columns)


def range_failure_counts(df: DataFrame, model: str, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Non-null values outside inclusive bounds per checked column, in one aggregate."""
    aggs = []
    for c, (lo, hi) in bounds.items():
        col = F.col(c)
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (col < F.lit(lo))
        if hi is not None:
            cond = cond | (col > F.lit(hi))
        aggs.append(F.count_if(col.isNotNull() & cond).alias(c))
    return _test_rows(df.agg(*aggs), model, list(bounds))


def _test_rows(one: DataFrame, model: str, columns: Sequence[str], test: str | None = None) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                              F.col(c).cast("bigint").alias("failures")) for c in columns])
    out = one.select(F.explode(rows).alias("s")).select("s.*")
    if test is not None:
        out = out.withColumn("test", F.lit(test))
    return out.withColumn("passed", F.col("failures") == 0)


def schema_differences(spark: SparkSession, tables: dict[str, tuple[T.StructType, Contract]]) -> DataFrame:
    """Rows for every column that is missing, extra or retyped against its contract.

    Only table metadata is compared; nullability is ignored because Parquet
    makes every stored column nullable.
    """
    rows = []
    for table_name, (schema, contract) in tables.items():
        stored = {f.name: f.dataType for f in schema.fields}
        declared = {f.name: f.dataType for f in contract.struct_type().fields}
        for name, dtype in declared.items():
            if name not in stored:
                rows.append((table_name, name, "missing", dtype.simpleString(), None))
            elif stored[name] != dtype:
                rows.append((table_name, name, "retyped", dtype.simpleString(), stored[name].simpleString()))
        for name, dtype in stored.items():
            if name not in declared:
                rows.append((table_name, name, "extra", None, dtype.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, issue string, "
                                       "expected_type string, actual_type string")
