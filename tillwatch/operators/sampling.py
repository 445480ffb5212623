"""Reproducible sampling for trial runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
TRIAL_FRACTION = 0.1


def validate_fraction(fraction: float | None) -> None:
    """Raise ``ValueError`` unless ``fraction`` is None or in the range [0, 1]."""
    if fraction is not None and not 0 <= fraction <= 1:
        raise ValueError(f"The sample fraction must lie from 0 to 1, got {fraction}")


def sample(
    df: DataFrame,
    fraction: float | None = None,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Sample approximately ``fraction`` of the rows without replacement, or return all rows if it is None.

    Without ``key``, rows are sampled independently, and the result is reproducible only with the same files and
    partitioning, which also depends on the number of cores. With ``key``, sampling uses the MD5 hash of ``seed:value``,
    so rows with the same key are kept or dropped together, regardless of cluster or file layout. Rows with a null key
    are dropped in this mode.
    """
    validate_fraction(fraction)
    if fraction is None:
        return df
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.filter(
        F.conv(digest.substr(1, 8), 16, 10).cast("long") < fraction * 2.0**32
    )
