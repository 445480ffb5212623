"""Locale-independent formatting for report tables and charts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column

# Late-evening hours highlighted in the hourly chart.
HIGHLIGHTED_HOURS = (22, 23)


def _format_two_decimals(value: ColumnOrName) -> Column:
    # format_number uses half-even rounding, whereas format_string would round half up.
    return F.translate(F.format_number(value, 2), ",", "")


def format_percent(rate: ColumnOrName) -> Column:
    """Format a percentage with two decimal places, e.g. ``1.25%``."""
    return F.concat(_format_two_decimals(rate), F.lit("%"))


def format_money(amount: ColumnOrName) -> Column:
    """Format a dollar amount with two decimal places, e.g. ``$1234.50``."""
    return F.concat(F.lit("$"), _format_two_decimals(amount))


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``12,651``."""
    return F.format_number(count, 0)


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour of the day, e.g. ``3:00``."""
    return F.concat(as_column(hour).cast("string"), F.lit(":00"))


def class_label(is_fraud: ColumnOrName, upper: bool = False) -> Column:
    """Return ``Fraudulent`` for label 1 and ``Legitimate`` otherwise."""
    label = F.when(as_column(is_fraud) == 1, "Fraudulent").otherwise("Legitimate")
    return F.upper(label) if upper else label


def is_highlighted(
    hour: ColumnOrName, highlighted_hours: Sequence[int] = HIGHLIGHTED_HOURS
) -> Column:
    """Return whether the hour is highlighted in the hourly chart."""
    return as_column(hour).isin(*highlighted_hours)
