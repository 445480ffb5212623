"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages but the last return the document :data:`COLUMNS` and ignore any extra columns. Every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import language, mixing, queries, secret_scan, simhash
from tillwatch.llm.frames import stage_and_clean_shuffle
from tillwatch.workspace import releasing, create_temp_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Minimum fraction of a document's letters that must belong to its dominant language.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null texts) or no dominant language, and fill in null ``lang`` values.

    The model is trained on the documents' own labels. If none is labelled, every document containing a letter is kept.
    """
    docs = docs.select(*COLUMNS)
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    accepted_df = language.with_language(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(
        docs.select(*COLUMNS), shingle_words=4, max_distance=4
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a marker and update ``n_chars``. Keeps all rows; clean and null texts are unchanged."""
    scanned_df = secret_scan.SecretLedger(spark, create_temp_dir(spark, "ledger")).scan(
        docs.select(*COLUMNS)
    )
    n_chars = F.when(F.size("findings") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        scanned_df.withColumn("text", secret_scan.redact_findings())
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix, emitting zero to two rows per document. Null counts as a separate source."""
    return mixing.explode_copies(
        queries.with_standard_mix(docs.select(*COLUMNS))
    ).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its pieces with their token ids and sequence positions."""
    return queries.standard_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage's output is written to the shared directory as Parquet and read back, so losing an executor only
    recomputes part of one stage. The stage's intermediate tables are cleaned up at that point.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output_dir = create_temp_dir(spark, "pipeline")
    for stage_name, apply_stage in STAGES:
        with releasing(spark):
            docs = stage_and_clean_shuffle(
                apply_stage(spark, docs, sf_dir), stage_name, output_dir
            )
    return docs
