"""Fraud metrics by region, state, city, grid cell and distance from home."""

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.geo import distance_km, is_valid_coordinate
from tillwatch.functions.money import band_index
from tillwatch.functions.rates import (
    HIGH_RISK_PERCENT,
    fraud_counts,
    label_totals,
    pooled_label_totals,
    rate_percent,
    sum_columns,
)
from tillwatch.operators.profiles import (
    MIN_STATE_ROWS,
    RATE_COLUMNS,
    fraud_rate_by,
    with_fraud_rate,
    filter_min_count,
)
from tillwatch.scaling.components import with_component
from tillwatch.scaling.joins import skew_join
from tillwatch.workspace import materialize

# Minimum transaction count for a city or grid area to qualify as a hotspot.
MIN_AREA_ROWS = 20

DISTANCE_EDGES_KM = (10, 50, 100, 500)

# Cell IDs are assigned in row-major order from the south-west, so they sort like (cell_y, cell_x).
_GRID_ROW_STRIDE = 1000
_CELL_ID_EXPR = f"(cell_y + 180) * {_GRID_ROW_STRIDE} + cell_x + 360"


def fraud_per_capita(
    transactions: DataFrame, min_count: int = MIN_STATE_ROWS
) -> DataFrame:
    """Compute frauds per 100,000 residents by state, counting each observed city once at its maximum population."""
    cities = transactions.groupBy("state", "city").agg(
        *label_totals(), F.max("city_population").alias("population")
    )
    states = cities.groupBy("state").agg(
        *pooled_label_totals(), F.count("*").alias("cities"), *sum_columns("population")
    )
    per_100k = F.expr("try_divide(fraud_transactions, population) * 100000")
    return filter_min_count(states, min_count).withColumn("frauds_per_100k", per_100k)


def regional_rollup(transactions: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Roll up fraud by state, by region and overall, with each area's share of its parent's fraud count."""
    states = transactions.groupBy("state").agg(*label_totals())
    with_region = states.join(
        state_regions.select("state", "region"), "state", "left"
    ).fillna({"region": "unknown"})
    area_level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'total' END AS area_level"
    )
    areas = with_fraud_rate(
        with_region.rollup("region", "state").agg(area_level, *pooled_label_totals())
    )
    parent_window = Window.partitionBy(
        "area_level", F.expr("if(area_level = 'state', region, NULL)")
    )
    share = (
        F.try_divide(
            "fraud_transactions", F.sum("fraud_transactions").over(parent_window)
        )
        * 100
    )
    parent_share = F.when(F.col("area_level") != "total", share).alias(
        "parent_share_percent"
    )
    return areas.select("area_level", "region", "state", *RATE_COLUMNS, parent_share)


def city_hotspots(
    transactions: DataFrame, min_lift: float = 2.0, min_count: int = MIN_AREA_ROWS
) -> DataFrame:
    """Return cities whose fraud rate is at least ``min_lift`` times the overall rate, with affected card counts."""
    fraud_card = F.expr("if(is_fraud = 1, card_id, NULL) AS fraud_card")
    cities = materialize(
        transactions.groupBy("state", "city", fraud_card)
        .agg(*label_totals())
        .groupBy("state", "city")
        .agg(*pooled_label_totals(), F.count("fraud_card").alias("fraud_cards"))
    )
    overall_rate = cities.agg(
        rate_percent(F.sum("fraud_transactions"), F.sum("total_transactions"))
    ).scalar()
    lift = F.try_divide("fraud_rate_percent", overall_rate).alias("lift")
    city_rates = with_fraud_rate(
        filter_min_count(cities.filter("city IS NOT NULL"), min_count)
    )
    return city_rates.select(
        "state", "city", *RATE_COLUMNS, lift, "fraud_cards"
    ).filter(F.col("lift") >= min_lift)


def _aggregate_grid_cells(transactions: DataFrame) -> DataFrame:
    """Compute the fraud rate per half-degree grid cell, based on cardholder home coordinates."""
    cell_keys = [
        F.expr("int(floor(2 * latitude)) AS cell_y"),
        F.expr("int(floor(2 * longitude)) AS cell_x"),
    ]
    return fraud_rate_by(
        transactions.filter(is_valid_coordinate("latitude", "longitude")), cell_keys
    )


def _is_hotspot(count_column: str, rate_column: str, min_count: int) -> Column:
    return (F.col(count_column) >= min_count) & (F.col(rate_column) > HIGH_RISK_PERCENT)


def grid_hotspots(transactions: DataFrame, min_count: int = MIN_AREA_ROWS) -> DataFrame:
    """Compute fraud rates for each half-degree grid cell and its 3x3 neighbourhood, and flag hotspots."""
    offsets_sql = ", ".join(
        f"struct({dy} AS dy, {dx} AS dx)" for dy, dx in product((-1, 0, 1), repeat=2)
    )
    centre_filter_sql = "FILTER (WHERE dy = 0 AND dx = 0)"
    areas = (
        _aggregate_grid_cells(transactions)
        .selectExpr("*", f"inline(array({offsets_sql}))")
        .groupBy(F.expr("cell_y + dy AS cell_y"), F.expr("cell_x + dx AS cell_x"))
        .agg(
            *(
                F.expr(f"max({name}) {centre_filter_sql} AS {name}")
                for name in RATE_COLUMNS
            ),
            F.sum("total_transactions").alias("area_transactions"),
            rate_percent(
                F.sum("fraud_transactions"), F.sum("total_transactions")
            ).alias("area_rate_percent"),
        )
    )
    is_hotspot = _is_hotspot("area_transactions", "area_rate_percent", min_count)
    return areas.filter("total_transactions IS NOT NULL").withColumn(
        "is_hotspot", is_hotspot
    )


def hotspot_regions(
    transactions: DataFrame, min_count: int = MIN_AREA_ROWS
) -> DataFrame:
    """Find connected components of high-risk cells sharing an edge or corner, each anchored at its lowest cell ID."""
    hotspots = _aggregate_grid_cells(transactions).filter(
        _is_hotspot("total_transactions", "fraud_rate_percent", min_count)
    )
    hotspots = materialize(hotspots.withColumn("cell", F.expr(_CELL_ID_EXPR)))
    neighbour_ids_sql = ", ".join(
        f"cell + {offset}"
        for offset in (1, _GRID_ROW_STRIDE - 1, _GRID_ROW_STRIDE, _GRID_ROW_STRIDE + 1)
    )
    candidate_edges = hotspots.selectExpr(
        "cell", f"explode(array({neighbour_ids_sql})) AS neighbour"
    )
    edges = candidate_edges.join(
        hotspots.selectExpr("cell AS neighbour"), "neighbour", "left_semi"
    )
    regions = (
        with_component(hotspots, "cell", edges, "region")
        .groupBy("region")
        .agg(
            F.min_by("cell_y", "cell").alias("anchor_y"),
            F.min_by("cell_x", "cell").alias("anchor_x"),
            F.count("*").alias("cells"),
            *pooled_label_totals(),
        )
    )
    return with_fraud_rate(regions.drop("region"))


def state_mix_adjusted_risk(
    transactions: DataFrame, min_count: int = MIN_STATE_ROWS
) -> DataFrame:
    """Compare each state's fraud count with the count expected from its mix of categories and amount bands."""
    counts = transactions.groupBy(
        "state", "merchant_category", band_index("amount").alias("band")
    ).agg(*fraud_counts())
    stratum_window = Window.partitionBy("merchant_category", "band")
    stratum_rate = F.sum("frauds").over(stratum_window) / F.sum("transactions").over(
        stratum_window
    )
    return (
        counts.withColumn("expected_frauds", F.col("transactions") * stratum_rate)
        .groupBy("state")
        .agg(*sum_columns("transactions", "frauds", "expected_frauds"))
        .filter(f"transactions >= {min_count}")
        .withColumn("risk_ratio", F.try_divide("frauds", "expected_frauds"))
    )


def get_merchant_locations(merchants: DataFrame) -> DataFrame:
    """Return the ID and location of each merchant with valid coordinates."""
    return merchants.filter(is_valid_coordinate("merch_lat", "merch_long")).select(
        "merchant_id", "merch_lat", "merch_long"
    )


def fraud_by_distance(
    transactions: DataFrame,
    merchants: DataFrame,
    edges: Sequence[int] = DISTANCE_EDGES_KM,
) -> DataFrame:
    """Compute the fraud rate by home-to-merchant distance band in km; ``unknown`` if either location is missing."""
    distance = F.col("kilometres")
    band = F.when(distance.isNull(), "unknown")
    for low, high in pairwise((0, *edges)):
        band = band.when(distance < high, f"{low}-{high}")
    band = band.otherwise(f"{edges[-1]}+").alias("distance_band")

    purchases = transactions.select(
        "merchant_id", "latitude", "longitude", "amount", "is_fraud"
    )
    joined = skew_join(purchases, get_merchant_locations(merchants), ["merchant_id"])
    joined = joined.withColumn(
        "kilometres", distance_km("latitude", "longitude", "merch_lat", "merch_long")
    )
    band_rates = fraud_rate_by(
        joined, [band], extra=[F.avg("amount").alias("avg_amount")]
    )
    return band_rates.select("distance_band", *RATE_COLUMNS, "avg_amount")
