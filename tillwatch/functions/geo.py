"""Geospatial expressions for latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that coordinates are in range. Nulls, NaN and sentinel values such as 999 do not pass."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def distance_km(
    from_lat: ColumnOrName,
    from_long: ColumnOrName,
    to_lat: ColumnOrName,
    to_long: ColumnOrName,
) -> Column:
    """Return the great-circle (haversine) distance in kilometres, or null if either point is invalid."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin((F.radians(end) - F.radians(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    half_chord = F.sqrt(
        haversine(from_lat, to_lat) + cos_lat_product * haversine(from_long, to_long)
    )
    distance = F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)
    return F.when(
        is_valid_coordinate(from_lat, from_long) & is_valid_coordinate(to_lat, to_long),
        distance,
    )
