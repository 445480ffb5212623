"""Readers for CSV exports whose columns differ in name, case and order from file to file.

Spark's CSV reader applies one file's header to all files. This module parses fields by position instead, and
joins each row to its own file's layout to select the source columns. Any number of layouts can be read in
one scan, and large files are split across tasks as usual.
"""

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.functions.columns import collection_literal
from tillwatch.functions.text import split_fields
from tillwatch.scaling.joins import skew_join
from tillwatch.schema import SOURCE_COLUMNS
from tillwatch.workspace import materialize

log = logging.getLogger(__name__)

# Quotes in quoted fields are escaped by doubling. Lines with too few or too many fields keep their parsed values.
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# The CSV parser fails on a line with more fields than this unless maxColumns is raised.
_DEFAULT_MAX_FIELDS = 20_480
_FIELD_AND_COMMA = r'(?:(?:"[^"]*+")*+[^,]*+,)'

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "64t",
    "spark.sql.files.openCostInBytes": "64t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

# Maximum number of files or layouts to log. FileLayouts.files has the full list.
_MAX_LOGGED_FILES = 100


def parse_header_columns(header_col: str) -> Column:
    """Parse a header line into column names. Empty names default to ``_c<position>``."""

    def fill_empty_name(name: Column, position: Column) -> Column:
        return F.when(name != "", name).otherwise(
            F.concat(F.lit("_c"), position.cast("string"))
        )

    return F.transform(split_fields(header_col), fill_empty_name)


def export_path(path_col: str) -> Column:
    """Return a file's export path: the ``file_id=<id>`` directory for a part file, otherwise the file's own path."""
    return F.regexp_replace(path_col, r"(/file_id=-?\d+)/part=\d+/[^/]+$", "$1")


class FileLayouts:
    """The positions of the 13 source columns in each file.

    ``files`` has one row per file, with its ``columns``, any ``missing`` or ``repeated`` source columns, and the
    source column ``positions``. A file with missing or duplicate source columns is rejected and has null positions.
    """

    def __init__(self, headers: DataFrame, file_key: str):
        """Build the layouts from ``headers``, which has one row per file with its ``header`` line."""
        self._key = file_key
        required_columns = f"array({', '.join(map(repr, SOURCE_COLUMNS))})"
        occurrences = "size(filter(names, name -> name = source))"
        files = (
            headers.select(file_key, parse_header_columns("header").alias("columns"))
            .withColumn("names", F.expr("transform(columns, name -> lower(name))"))
            .selectExpr(
                file_key,
                "columns",
                f"array_except({required_columns}, names) AS missing",
                f"filter({required_columns}, source -> {occurrences} > 1) AS repeated",
                f"transform({required_columns}, source -> int(array_position(names, source)) - 1) AS positions",
            )
            .withColumn(
                "positions",
                F.expr("if(size(missing) + size(repeated) = 0, positions, NULL)"),
            )
        )
        self.files = materialize(files)

    def exports(self) -> DataFrame:
        """Return ``files`` with part files deduplicated to one row per export."""
        if self._key != "source_file":
            return self.files
        return self.files.withColumn(
            "source_file", export_path("source_file")
        ).distinct()

    def refused(self) -> DataFrame:
        """Return the rejected exports with their missing and duplicate columns."""
        return (
            self.exports()
            .filter("positions IS NULL")
            .select(self._key, "missing", "repeated")
        )

    def log_findings(self) -> None:
        """Log the detected column layouts and warn about rejected files."""
        for columns, file_count in (
            self.exports()
            .groupBy("columns")
            .count()
            .orderBy(F.desc("count"))
            .take(_MAX_LOGGED_FILES)
        ):
            log.info("%d file(s) have the columns %s", file_count, columns)
        for name, missing, repeated in (
            self.refused().orderBy(self._key).take(_MAX_LOGGED_FILES)
        ):
            log.warning(
                "Refused %s: missing columns %s, repeated columns %s",
                name,
                missing,
                repeated,
            )

    @cached_property
    def _summary(self) -> Row:
        """The most common layout (``usual``) and each source column's distinct ``positions`` across all files."""
        position_sets = ", ".join(
            f"sort_array(collect_set(positions[{index}]))"
            for index in range(len(SOURCE_COLUMNS))
        )
        common_layout = "mode(struct(positions, size(columns)), true) AS usual"
        return self.files.selectExpr(
            common_layout, f"array({position_sets}) AS positions"
        ).first()

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the column ``positions`` and header field count (``header_fields``) of each row's file.

        Only files that differ from the most common layout are joined, which keeps the lookup side small or empty.
        """
        positions, field_count = self._summary.usual or (None, 0)
        default_positions = collection_literal(positions, "array<int>")
        layouts = self.files.selectExpr(
            self._key, "positions", "size(columns) AS header_fields"
        )
        overrides = layouts.filter(
            ~F.col("positions").eqNullSafe(default_positions)
            | (F.col("header_fields") != field_count)
        )
        return (
            skew_join(df, overrides, [self._key])
            .withColumn(
                "positions",
                F.when(F.isnull("header_fields"), default_positions).otherwise(
                    F.col("positions")
                ),
            )
            .fillna({"header_fields": field_count})
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the source columns, parsed from ``line_text`` as strings, to the output of :meth:`attach`.

        All source columns are null for rows from a rejected file.
        """
        # Requesting one extra field makes the parser pad short lines without raising an error for each.
        field_count = (
            max(
                (pos for positions in self._summary.positions for pos in positions),
                default=0,
            )
            + 2
        )
        schema = ", ".join(f"_c{pos} string" for pos in range(field_count))
        options = {**_CSV_OPTIONS, "maxColumns": str(_DEFAULT_MAX_FIELDS + field_count)}
        # Lines that could exceed the parser's field limit are truncated after the last field that any file needs.
        truncated = F.regexp_substr(
            "line_text", F.lit(f"^{_FIELD_AND_COMMA}{{{field_count}}}+")
        )
        line = F.coalesce(
            F.when(F.octet_length("line_text") >= _DEFAULT_MAX_FIELDS, truncated),
            "line_text",
        )

        column_exprs = []
        for index, (name, positions) in enumerate(
            zip(SOURCE_COLUMNS, self._summary.positions, strict=True)
        ):
            branches = " ".join(f"WHEN {pos} THEN _c{pos}" for pos in positions or [0])
            column_exprs.append(f"CASE positions[{index}] {branches} END AS `{name}`")
        parsed = lines.select("*", F.inline(F.array(F.from_csv(line, schema, options))))
        return parsed.selectExpr(*lines.columns, *column_exprs)


def read_exports(
    spark: SparkSession, paths: str | list[str]
) -> tuple[DataFrame, FileLayouts]:
    """Recursively read all files in ``paths`` as CSV exports with headers, in one pass over the text.

    Returns the rows of the accepted files (``source_file`` plus the source columns as strings) and the layouts.
    """
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    lines = text_df.selectExpr(
        "_metadata.file_path AS source_file", "value AS line_text"
    )
    with settings.overridden(spark, _ONE_TASK_PER_FILE):
        layouts = FileLayouts(
            _first_row_per_partition(lines.withColumnRenamed("line_text", "header")),
            "source_file",
        )
    records = layouts.parse(
        layouts.attach(lines).filter("positions IS NOT NULL AND line_text != ''")
    )
    is_header = F.lower("amt").eqNullSafe("amt")
    return records.filter(~is_header).select("source_file", *SOURCE_COLUMNS), layouts


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Read only the first row of each partition.

    ``limit`` plans a LocalLimit under a GlobalLimit. PySpark has no API for LocalLimit alone, so extract it here.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )


def read_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read all columns from one CSV file, or from several with the same header.

    Schema inference requires a second pass and is not needed for cleaning.
    """
    return spark.read.csv(
        path, header=True, inferSchema=infer_schema, enforceSchema=False, **_CSV_OPTIONS
    )
