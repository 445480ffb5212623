"""Build the fraud report from clean transactions or directly from a folder of CSV exports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.intake import load_exports
from tillwatch.operators import report
from tillwatch.operators.amounts import amount_bands, amount_stats_from_counts
from tillwatch.operators.cleaning import clean
from tillwatch.operators.comparison import compare_rates
from tillwatch.operators.profiles import Profiles, overview
from tillwatch.operators.sampling import validate_fraction, sample
from tillwatch.sources.exports import read_exports
from tillwatch.sources.storage import write_tables
from tillwatch.workspace import materialize

log = logging.getLogger(__name__)


def build_report(
    transactions: DataFrame, sample_fraction: float | None = None
) -> dict[str, DataFrame]:
    """Build all report tables, keyed by name, from the transactions or a seeded sample of them.

    The source is read and sampled in a single scan, so every table describes the same rows.
    """
    profiles = Profiles.of(sample(transactions, sample_fraction), count_amounts=True)
    stats = materialize(amount_stats_from_counts(profiles.amount_counts))
    return {
        "overview": profiles.overview,
        "fraud_by_category": profiles.categories,
        "fraud_by_state": profiles.states,
        "fraud_by_hour": profiles.hours,
        "rates_by_dimension": report.rates_by_dimension(profiles),
        "amount_stats": stats,
        "amount_bands": amount_bands(profiles.amount_counts, weight="rows_at"),
        "category_risk_table": report.category_risk_table(profiles.categories),
        "state_ranking": report.state_ranking(profiles.states),
        "amount_summary": report.amount_summary(stats),
        "hourly_report": report.hourly_report(profiles.hours),
        "key_findings": report.key_findings(profiles),
        **report.chart_series(profiles),
    }


def report_on_exports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    sample_fraction: float | None = None,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Read and clean the CSV exports, write the report, and return the written tables.

    Files missing a required column are skipped, logged, and listed in the ``refused_files`` table.
    """
    validate_fraction(sample_fraction)
    records, layouts = read_exports(spark, input_folder)
    layouts.log_findings()
    tables = build_report(clean(records), sample_fraction)
    written_tables = write_tables(
        {**tables, "refused_files": layouts.refused()}, output_folder, file_format
    )
    log.info(
        "Analysed %d transactions, of which %d are frauds (%.2f%%)",
        *written_tables["overview"].first()
    )
    log.info("Wrote %d report tables to %s", len(written_tables), output_folder)
    return written_tables


def export_charts(
    transactions: DataFrame, output_folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write the data series for the four charts, one table each, and return the written tables."""
    return write_tables(
        report.chart_series(Profiles.of(transactions)), output_folder, file_format
    )


def compare_with_exports(
    feed: DataFrame, input_folder: str, output_folder: str
) -> DataFrame:
    """Load another issuer's CSV exports into ``output_folder``, and test their fraud rates against the clean feed's."""
    exports = load_exports(feed.sparkSession, input_folder, output_folder)
    log.info(
        "The feed has %d rows, of which %d are frauds (%.2f%%)", *overview(feed).first()
    )
    return compare_rates(export=exports, feed=feed)
