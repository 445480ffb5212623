"""Mix corpus sources to target weights by capped water-filling, using only DataFrame operations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.frames import (
    restore,
    pack_original_columns,
    stage_and_clean_shuffle,
    text_or_empty,
    uniform_draw,
)
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.sequences import Sequences, position
from tillwatch.scaling.small import create_local_df
from tillwatch.workspace import scratch_folder

# Takes one row per ``source``, with its ``source_size`` in words, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"
_DRAW_BUCKETS = 4096


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(_WORD)).cast("long")


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up each source by name. Unlisted sources are excluded from the mix."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources_df.sparkSession, list(weights.items()), "name string, weight double"
        )
        return sources_df.join(weights_df, F.expr("source <=> name"), "left")

    return assign_weights


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that cycles ``pattern`` over the sources in code point order, with the null source last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        keyed_df = sources_df.withColumn("key", _source_key("source"))
        ranked_df = Sequences(keyed_df, [], ["key"]).with_running(
            keyed_df, place=position()
        )
        weights = F.array(*(F.lit(float(weight)) for weight in pattern))
        return ranked_df.withColumn(
            "weight", F.get(weights, ((F.col("place") - 1) % len(pattern)).cast("int"))
        )

    return assign_weights


def with_mix(
    docs_df: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many times each document appears in a mix of ``budget_share`` times the corpus word count.

    The budget is allocated by weight, with each source capped at ``max_epochs`` times its size. The excess is
    redistributed until none remains or all sources are capped. A source is repeated for as many full epochs as its target
    allows. The remainder is filled with documents in seeded order, leaving the source within half a document of its target.

    Adds ``size`` (words), ``source_size``, ``target`` (per source, in words) and ``copies``. The text is scanned twice
    and is shuffled only if there are too many sources to broadcast. Null text has size 0, and null counts as a separate
    source. Rows with the same id and text each count, but are sampled together as if they were one longer document. A
    source with no words or no positive weight gets no copies. The result does not depend on the partitioning.

    To mix by tokens or another unit instead of words, pass a ``size`` column name. Null and negative sizes count as 0.
    """
    packed_df = pack_original_columns(
        docs_df,
        source=F.col(source).cast("string"),
        key=_source_key(source),
        size=(
            word_count(text)
            if size is None
            else F.greatest(F.col(size).cast("long"), F.lit(0))
        ),
        draw=uniform_draw(seed, doc_id, text_or_empty(text)),
    )
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        doc_sizes_df = stage_and_clean_shuffle(
            packed_df.drop("row"), "sizes", scratch_dir
        )
        sources_df = stage_and_clean_shuffle(
            doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
            "sources",
            scratch_dir,
        )
        weighted_df = weighting(sources_df).select(
            _source_key("source").alias("key"), "source_size", "weight"
        )
        targets_df = water_fill(
            stage_and_clean_shuffle(weighted_df, "weights", scratch_dir),
            budget_share,
            max_epochs,
        )
        sampling_plan_df = stage_and_clean_shuffle(
            _with_sampling_cutoff(targets_df, doc_sizes_df, scratch_dir), "mix"
        )

    joined_df = skew_join(packed_df.drop("source"), sampling_plan_df, ["key"])
    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(
        0
    )
    return restore(
        joined_df,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=copies,
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row from :func:`with_mix` ``copies`` times, adding a zero-based ``copy`` index."""
    return mixed_df.filter("copies > 0").withColumn(
        "copy", F.expr("explode(sequence(0L, copies - 1))")
    )


def water_fill(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column that allocates the budget using each row's ``source_size`` and ``weight``.

    Each iteration clamps the sources that reach their cap at the current level (words per unit of weight), then raises
    the level to redistribute the excess. An iteration runs one aggregation, and only a few are needed to converge.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        aggregations = [
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ]
        total_size, capped_size, uncapped_weight = sources_df.agg(*aggregations).first()
        next_level = (
            (total_size * budget_share - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _source_key(source: str) -> Column:
    """Build a non-null string join key for the source that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("+"), F.col(source).cast("string")), F.lit("-"))


def _with_sampling_cutoff(
    targets_df: DataFrame, doc_sizes_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Add each source's number of full ``epochs`` and ``last_draw``, the inclusive cutoff for one extra copy.

    A source may be too large to sort in one task, so word counts are first aggregated by draw bucket. Only the bucket
    in which the cumulative count reaches the remaining target is then sorted.
    """
    targets_df = targets_df.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    bucketed_df = doc_sizes_df.withColumn(
        "bucket", F.floor(F.col("draw") * _DRAW_BUCKETS)
    )
    cutoff_buckets_df = (
        _with_cumulative_words(bucketed_df, "bucket")
        .join(
            targets_df.selectExpr("key", "target - epochs * source_size AS wanted"),
            "key",
        )
        .filter("before < wanted AND wanted <= before + words")
        .selectExpr("key", "bucket", "wanted - before AS wanted")
    )
    cutoff_buckets_df = stage_and_clean_shuffle(
        cutoff_buckets_df, "last-buckets", scratch_dir
    )
    cutoffs_df = (
        _with_cumulative_words(
            skew_join(bucketed_df, cutoff_buckets_df, ["key", "bucket"], "inner"),
            "draw",
            "bucket",
            "wanted",
        )
        .groupBy("key", "bucket")
        .agg(F.expr("max(draw) FILTER (WHERE before + words / 2 <= wanted) AS drawn"))
        .selectExpr("key", f"coalesce(drawn, bucket / {_DRAW_BUCKETS}) AS last_draw")
    )
    return targets_df.drop("weight").join(cutoffs_df, "key", "left")


def _with_cumulative_words(
    df: DataFrame, order_col: str, *extra_group_cols: str
) -> DataFrame:
    """Sum ``words`` by source and ``order_col``, and add the exclusive running total as ``before``."""
    totals_df = df.groupBy("key", order_col, *extra_group_cols).agg(
        F.sum("size").alias("words")
    )
    return totals_df.withColumn(
        "before",
        F.sum("words").over(Window.partitionBy("key").orderBy(order_col))
        - F.col("words"),
    )
