"""Data quality metrics for the completeness and validity of the raw input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.rates import fraud_counts, sum_columns
from tillwatch.functions.text import field_count
from tillwatch.operators.cleaning import is_clean, normalize, with_event_time
from tillwatch.scaling.small import create_names_df
from tillwatch.schema import SOURCE_COLUMNS
from tillwatch.sources.archive import ExportArchive
from tillwatch.workspace import materialize


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and top value frequency for each source column."""
    dtypes = dict(raw.dtypes)
    # Adding zero normalizes -0.0 to 0.0, which would otherwise cast to a different string.
    string_casts = {
        name: f"string(`{name}`{' + 0' if dtypes.get(name) == 'double' else ''})"
        for name in SOURCE_COLUMNS
    }
    stack_args = ", ".join(
        f"'{name}', {cast_sql}" for name, cast_sql in string_casts.items()
    )
    unpivoted = raw.selectExpr(
        f"stack({len(string_casts)}, {stack_args}) AS (column_name, value)"
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("found")
    )
    return (
        value_counts.unionByName(
            create_names_df(raw.sparkSession, "column_name", SOURCE_COLUMNS),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(found) AS total_rows"),
            F.expr("sum(found) FILTER (WHERE value IS NULL) AS null_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(found) FILTER (WHERE value IS NOT NULL) AS top_value_rows"),
        )
        .fillna(0)
    )


def feed_health_by_day(raw: DataFrame) -> DataFrame:
    """Count delivered rows and data quality issues per posting date, to detect feed degradation.

    Except for ``delivered_rows`` and ``repeated_rows`` (duplicates beyond the first row), the counts are of distinct
    transactions. A transaction is late if it was posted more than a day after its event time.
    """
    normalized = with_event_time(normalize(raw, keep=["txn_id", "posted_at"]))
    transactions = normalized.groupBy(
        "txn_id",
        F.expr("date(posted_at) AS posted_date"),
        is_clean().alias("is_clean"),
        F.expr("posted_at - event_time > INTERVAL 1 DAY AS is_late"),
    ).agg(F.count("*").alias("copies"))
    return transactions.groupBy("posted_date").agg(
        F.expr("sum(copies) AS delivered_rows"),
        F.expr("sum(copies - 1) AS repeated_rows"),
        F.expr("count_if(NOT is_clean) AS rejected_transactions"),
        F.expr("count_if(is_late IS NULL) AS untimed_transactions"),
        F.expr("count_if(is_late) AS late_transactions"),
    )


def spelling_variants(transactions: DataFrame) -> DataFrame:
    """Find categories and states that differ from a more frequent value only in case or leading and trailing spaces.

    The report compares strings exactly, so each variant appears there as a separate small group.
    """
    unpivot_sql = "stack(2, 'category', merchant_category, 'state', state) AS (dimension, spelling)"
    spellings = (
        transactions.selectExpr(unpivot_sql, "is_fraud")
        .groupBy("dimension", "spelling")
        .agg(*fraud_counts())
    )
    variant_window = Window.partitionBy(
        "dimension", F.lower(F.trim("spelling"))
    ).orderBy(F.desc("transactions"), "spelling")
    canonical_spelling = (
        F.first("spelling").over(variant_window).alias("usual_spelling")
    )
    spellings = spellings.select(
        "dimension", "spelling", canonical_spelling, "transactions", "frauds"
    )
    return spellings.filter("spelling != usual_spelling")


def audit_archive(archive: ExportArchive) -> dict[str, DataFrame]:
    """Build two audit tables in a single pass over the exports' data lines.

    ``files`` lists each export's missing columns and its counts of short lines, long lines and clean rows.
    ``ragged_lines`` lists the lines whose number of ``fields`` differs from their file's ``header_fields``.
    """
    records = archive.records().withColumn("fields", field_count("line_text"))
    normalized = normalize(
        records, keep=["file_id", "line_no", "fields", "header_fields", "line_text"]
    )
    # Each ragged line gets its own group; all other lines in a file share the null key.
    ragged_key = F.expr(
        "if(fields != header_fields, struct(line_no, fields, header_fields, line_text), NULL) AS ragged"
    )
    aggregates = [
        F.count("*").alias("data_lines"),
        F.count_if(is_clean()).alias("clean_rows"),
    ]
    line_groups = materialize(
        normalized.groupBy("file_id", ragged_key).agg(*aggregates)
    )
    counts = line_groups.groupBy("file_id").agg(
        *sum_columns("data_lines"),
        F.expr("count_if(ragged.fields < ragged.header_fields) AS short_lines"),
        F.expr("count_if(ragged.fields > ragged.header_fields) AS long_lines"),
        *sum_columns("clean_rows"),
    )
    files = archive.layouts.files.selectExpr(
        "file_id", "size(missing) AS missing_columns", "missing", "repeated"
    )
    return {
        "files": files.join(counts, "file_id", "left").fillna(0),
        "ragged_lines": line_groups.filter("ragged IS NOT NULL").select(
            "file_id", "ragged.*"
        ),
    }


def repeated_export_lines(archive: ExportArchive) -> DataFrame:
    """Count each export's in-file duplicate lines and its distinct lines already seen in an earlier export.

    The report counts every delivered line, so this shows how much duplicates inflate it. Exports are ordered by
    ``file_id``, and lines are compared by SHA-256 digest to avoid shuffling their text.
    """
    digest = F.expr("unhex(sha2(line_text, 256)) AS digest")
    line_counts = (
        archive.data_lines()
        .groupBy("file_id", digest)
        .agg(F.count("*").alias("copies"))
    )
    # One row of totals per export, plus one row per distinct line, attributed to the first export that contains it.
    totals = line_counts.groupingSets(
        [["file_id"], ["digest"]], "file_id", "digest"
    ).agg(
        F.min("file_id").alias("export"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("different"),
    )
    export_totals = totals.groupBy(F.col("export").alias("file_id")).agg(
        F.expr("max(copies) FILTER (WHERE digest IS NULL) AS data_lines"),
        F.expr("max(different) FILTER (WHERE digest IS NULL) AS different"),
        F.expr("count(digest) AS new_lines"),
    )
    duplicate_exprs = (
        "data_lines - different AS repeated_in_file",
        "different - new_lines AS seen_in_earlier_file",
    )
    return export_totals.selectExpr(
        "file_id", "data_lines", *duplicate_exprs, "new_lines"
    )
