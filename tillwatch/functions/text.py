"""Expressions for parsing numbers and CSV fields from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column

# Possessive quantifiers prevent backtracking, keeping match time linear in the input length.
_DECIMAL = r"^ *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
_QUOTED = r'"[^"]*+"?'
_FIELD_AFTER_COMMA = rf',((?:[^,"]++|{_QUOTED})*+)'


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Other input yields null, even ``NaN`` and ``1d``, which a cast accepts."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. A null or empty line yields an empty array."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    line = as_column(line)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA))
    return F.when(line != "", F.transform(fields, unquote)).otherwise(F.array())


def field_count(line: ColumnOrName) -> Column:
    """Count the fields in a CSV line as the number of commas outside double quotes, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )
