"""Test data and helpers for the corpus tests. All languages, texts and credentials here are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.scaling.small import create_local_df

SYLLABLES = {
    "aa": ["ka", "ki", "to", "mu", "na", "ri", "sho", "ya"],
    "bb": ["stra", "berg", "ung", "lich", "öl", "pf", "ein", "keit"],
    "cc": ["ция", "но", "ст", "ва", "ли", "про", "же", "ды"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "😀 é   \x1c\x00 İ ſ K",
    "Two Words",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row key id node cell size draw target copies copy epochs count start end length score kept findings blob doc found
    gaps removed label lang_pred component_id fingerprint n_words n_tokens weight vector content part place _salt _ways
""".split()


def generate_text(n_words: int, seed: int, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        token + rng.choice([" "] * 12 + [", ", ".\n"]) for token in tokens
    ).strip()


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id bigint, text string").coalesce(3)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    df = create_local_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.withColumn("n_chars", F.length("text").cast("long")).coalesce(3)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering blank and unusual texts, duplicate rows, a reused id, null ids and one very long text."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(first_id - 1, generate_text(120, -1))] * 3,
        (first_id - 1, generate_text(120, -2)),
    ]
    return [
        *rows,
        (None, generate_text(120, -3)),
        (None, None),
        (first_id - 2, generate_text(90_000, -4)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))


def count_shuffled_rows(collected_df: DataFrame, column: str) -> int:
    """Count the rows written by shuffles that include ``column``. The DataFrame must already have been collected."""
    total = 0
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total
