"""The fraud report and its component tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import reporting
from tillwatch.operators import amounts, profiles, ranking, report
from tillwatch.operators.sampling import TRIAL_FRACTION
from tillwatch.scaling.small import union_all
from tillwatch.sources import catalog
from tillwatch.sources.storage import write_tables
from tillwatch.workspace import make_temp_output_path


def full_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report end to end: read the CSV exports, write every report table and return the summary metrics."""
    with catalog.read_export_archive(spark, data_dir).restored() as exports:
        return report.summarize_report(
            reporting.report_on_exports(
                spark, exports, make_temp_output_path(spark, "report")
            )
        )


def sampled_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a trial report for a 10% random sample of the feed and return its fraud rates."""
    tables = reporting.build_report(
        catalog.transactions(spark, data_dir), TRIAL_FRACTION
    )
    return write_tables(tables, make_temp_output_path(spark, "trial-report"))[
        "rates_by_dimension"
    ]


def chart_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table of data points for each of the report's four charts and return their union."""
    return union_all(
        reporting.export_charts(
            catalog.transactions(spark, data_dir),
            make_temp_output_path(spark, "charts"),
        ).values()
    )


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the riskiest category, state and hour."""
    return report.key_findings(
        profiles.Profiles.of(catalog.transactions(spark, data_dir))
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned transaction count, fraud count and overall fraud rate."""
    return profiles.overview(catalog.transactions(spark, data_dir))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and mean amount per merchant category, riskiest first."""
    return profiles.fraud_by_category(catalog.transactions(spark, data_dir))


def fraud_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and mean city population per state, riskiest first."""
    return profiles.fraud_by_state(catalog.transactions(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per hour of day."""
    return profiles.fraud_by_hour(catalog.transactions(spark, data_dir))


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by category, state and hour, including all subtotals."""
    return profiles.fraud_cube(catalog.transactions(spark, data_dir))


def category_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten riskiest merchant categories with their ranks and risk levels."""
    return report.category_risk_table(fraud_by_category(spark, data_dir))


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten riskiest states with their ranks."""
    return report.state_ranking(fraud_by_state(spark, data_dir))


def top_categories_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three riskiest merchant categories in each state."""
    return ranking.top_categories_per_state(catalog.transactions(spark, data_dir))


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fraud metrics with display labels, for hours that meet the minimum transaction count."""
    return report.hourly_report(fraud_by_hour(spark, data_dir))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the highest fraud rate, along with its underlying counts."""
    return ranking.peak_hour(fraud_by_hour(spark, data_dir))


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, exact median and count of fraudulent and of legitimate amounts."""
    return report.amount_summary(
        amounts.amount_stats(catalog.transactions(spark, data_dir), exact=True)
    )


def issuer_risk_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify statistically significant fraud rate differences between the CSV exports and the feed."""
    feed = catalog.transactions(spark, data_dir)
    with catalog.read_export_archive(spark, data_dir).restored() as exports:
        return reporting.compare_with_exports(
            feed, exports, make_temp_output_path(spark, "loaded-exports")
        )
