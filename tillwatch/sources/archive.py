"""CSV exports archived as a table of ``file_id``, ``line_no`` and ``line_text``. Line 1 is the header."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.scaling.joins import skew_join
from tillwatch.sources.exports import FileLayouts, parse_header_columns
from tillwatch.workspace import materialize, scratch_folder

# Bounds on the line count of a restored part file. A short export may fall below the minimum.
_MIN_PART_LINES = 20_000
_MAX_PART_LINES = 5_000_000

_IS_DATA_LINE = "line_no != 1 AND line_text != ''"


class ExportArchive:
    """Reads archived exports in place, or restores them as files."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def _headers(self) -> DataFrame:
        return self.lines.filter("line_no = 1").selectExpr(
            "file_id", "line_text AS header"
        )

    def columns(self) -> DataFrame:
        """Return one row per file and header field, with its 0-based ``position`` and ``column_name``."""
        fields = F.posexplode(parse_header_columns("header")).alias(
            "position", "column_name"
        )
        return self._headers().select("file_id", fields)

    @cached_property
    def layouts(self) -> FileLayouts:
        """The column layout of every file, including files with a missing header."""
        return FileLayouts(self._files(), "file_id")

    def _files(self) -> DataFrame:
        """Return each file's ``header``, line count (``lines``) and ``last_line`` number in a single scan."""
        # Grouping by the header keeps strings out of the first aggregation buffer, which avoids sorting all lines.
        return (
            self.lines.groupBy(
                "file_id", F.expr("if(line_no = 1, line_text, NULL) AS header")
            )
            .agg(F.count("*").alias("lines"), F.max("line_no").alias("last_line"))
            .groupBy("file_id")
            .agg(
                F.sum("lines").alias("lines"),
                *(F.max(name).alias(name) for name in ("header", "last_line")),
            )
        )

    def data_lines(self) -> DataFrame:
        """Return the non-empty lines, excluding headers."""
        return self.lines.filter(_IS_DATA_LINE)

    def records(self) -> DataFrame:
        """Return the data lines with their file's layout and the source columns parsed as strings."""
        return self.layouts.parse(self.layouts.attach(self.data_lines()))

    def restore(self, output_dir: str, lines_per_part: int | None = None) -> str:
        """Write the exports as CSV files under ``file_id=<id>/`` in a new ``output_dir``, and return its path.

        Large exports are split into part files, each starting with the header, so they can be written in parallel.
        Empty lines are dropped.
        """
        files = materialize(self._files())
        if lines_per_part is None:
            num_tasks = 4 * self.lines.sparkSession.sparkContext.defaultParallelism
            total_lines = files.agg(F.sum("lines")).first()[0] or 0
            lines_per_part = min(
                max(total_lines // num_tasks, _MIN_PART_LINES), _MAX_PART_LINES
            )
        files = files.withColumn(
            "numbers_per_part",
            F.expr(f"ceil(last_line / ceil(lines / {lines_per_part}))"),
        )
        part_expr = "explode(sequence(0, (last_line - 1) div numbers_per_part)) AS part"
        headers = files.selectExpr(
            "file_id", part_expr, "NULL AS line_no", "coalesce(header, '') AS line_text"
        )
        lines = skew_join(
            self.data_lines(),
            files.select("file_id", "numbers_per_part"),
            ["file_id"],
            "inner",
        )
        (
            lines.selectExpr(
                "file_id",
                "(line_no - 1) div numbers_per_part AS part",
                "line_no",
                "line_text",
            )
            .unionByName(headers)
            .repartition("file_id", "part")
            .sortWithinPartitions("file_id", "part", F.asc_nulls_first("line_no"))
            .drop("line_no")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("file_id", "part")
            .text(output_dir)
        )
        return output_dir

    @contextmanager
    def restored(self) -> Iterator[str]:
        """Restore the exports to a temporary directory and yield its path."""
        with scratch_folder(self.lines.sparkSession) as temp_dir:
            yield self.restore(f"{temp_dir}/exports")
