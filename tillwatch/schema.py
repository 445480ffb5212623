"""Column names and types of the payment feed and the cleaned transaction table."""

# The 13 required source columns, mapped to their canonical names in the cleaned table.
SOURCE_TO_CANONICAL = {
    "trans_date_trans_time": "transaction_time",
    "category": "merchant_category",
    "amt": "amount",
    "first": "first_name",
    "last": "last_name",
    "gender": "gender",
    "city": "city",
    "state": "state",
    "lat": "latitude",
    "long": "longitude",
    "city_pop": "city_population",
    "job": "job",
    "is_fraud": "is_fraud",
}
SOURCE_COLUMNS = tuple(SOURCE_TO_CANONICAL)
CANONICAL_COLUMNS = tuple(SOURCE_TO_CANONICAL.values())

# Types of the non-string canonical columns.
NUMERIC_TYPES = {
    "amount": "double",
    "latitude": "double",
    "longitude": "double",
    "city_population": "int",
    "is_fraud": "int",
}
CANONICAL_SCHEMA = ", ".join(
    f"{name} {NUMERIC_TYPES.get(name, 'string')}" for name in CANONICAL_COLUMNS
)

# Columns specific to the typed feed. Cleaning passes them through when present.
FEED_EXTRA_COLUMNS = ("txn_id", "card_id", "merchant_id", "dob", "posted_at")

FEED_SCHEMA = """
    txn_id bigint, trans_date_trans_time string, card_id bigint, merchant_id bigint, category string,
    amt double, first string, last string, gender string, city string, state string, lat double,
    long double, city_pop int, job string, dob date, is_fraud int, posted_at timestamp_ntz
"""

VERDICT_SCHEMA = """
    update_id bigint, txn_id bigint, reported_at timestamp_ntz, is_fraud int, reported_by string, note string
"""
