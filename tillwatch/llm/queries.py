"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    chat,
    embeddings,
    language,
    mixing,
    packing,
    quality,
    repeats,
    secret_scan,
    simhash,
    token_counts,
)
from tillwatch.llm.frames import text_bytes
from tillwatch.llm.tokenizing import get_tokenizer_path
from tillwatch.workspace import create_temp_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources to a budget of 150% of the word count, with cyclic weights of 5, 2 and 1 and at most two epochs."""
    return mixing.with_mix(
        docs, mixing.cyclic_weights((5, 2, 1)), budget_share=1.5, max_epochs=2
    )


def standard_packing(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens; return each piece with its ``ids`` and checksum."""
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), capacity=1024, end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return standard_packing(read_table(spark, data_dir, "documents")).drop("ids")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking documents within Hamming distance 4."""
    return simhash.simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's duplicate passages of at least 400 bytes, with a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.length(text_bytes("text")).cast("long")
    return repeats.with_repeats_removed(docs, min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    mixed = with_standard_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate group at a cosine similarity of at least 0.9."""
    return embeddings.embedding_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret findings as ``kind:start:end``, with counts and a digest for the base rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    scanned = secret_scan.SecretLedger(spark, create_temp_dir(spark, "ledger")).scan(
        docs
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and a model trained on ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.with_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = token_counts.load_word_pieces(
        get_tokenizer_path(WORD_PIECE_VOCABULARY)
    )
    return token_counts.with_token_counts(docs, vocabulary).drop("text")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation into training examples from each participant's perspective."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))
