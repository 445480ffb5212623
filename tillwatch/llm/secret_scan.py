"""Incremental secret scanning across all versions of all files, using only DataFrame operations.

Each text (*blob*) is identified by its SHA-256, and each rule by a hash of its definition (*version*). A ledger records
the rule versions applied to each blob and their findings. A scan processes only the (blob, version) pairs missing from
the ledger, so duplicate files are scanned once, and changing a rule reruns only that rule.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm import spans
from tillwatch.llm.frames import (
    restore,
    pack_original_columns,
    stage_and_clean_shuffle,
    text_bytes,
    text_or_empty,
)
from tillwatch.scaling.joins import fits_broadcast, skew_join
from tillwatch.sources.storage import BatchTable

_FINDING_TYPE = "struct<start: bigint, end: bigint, byte_start: bigint, byte_end: bigint, version: string>"
_LEDGER_SCHEMA = f"blob binary, versions array<string>, findings array<{_FINDING_TYPE}>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of the Java regex ``pattern``.

    The pattern must not match the empty string. The full match is reported if capture ``group`` has at least
    ``min_length`` characters. ``hint`` is a cheaper prefilter regex that must match every text ``pattern`` matches;
    texts that fail it are skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str | None = None

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A lookbehind from the few colons and equals signs is much cheaper than trying five keywords at every position.
_ASSIGNMENT_HINT = r"""[:=](?<=(?i:password|passwd|secret|token|key|["'\x20]).)"""

# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=6, hint=_ASSIGNMENT_HINT),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, JSON web tokens, bearer tokens and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+(?:-----END [A-Z ]{1,31}-----)?",
    ),
    Rule(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"Bearer [A-Za-z0-9+/_.=~-]{24,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


class SecretLedger:
    """Scan history stored as a Parquet table at ``path``. Contains match offsets, never the secrets themselves.

    Each scan appends one batch, which becomes visible only when complete, so an interrupted scan is safe to retry.
    Old batches are compacted to keep the batch count low. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self.table = BatchTable(spark, path, _LEDGER_SCHEMA)
        self._rules = list(dict.fromkeys(rules))
        self._versions = F.array(*(F.lit(rule.version) for rule in self._rules))

    def scan(self, files: DataFrame, text: str = "text") -> DataFrame:
        """Scan the pending texts in ``files``, update the ledger, and add a ``findings`` column.

        Each finding has a ``kind``, ``start`` and ``end`` in code points, and ``byte_start`` and ``byte_end``. Ends are
        exclusive. Findings are sorted by start, then by rule order, and different kinds may overlap. Null text is
        treated as empty and has no findings. Each input row is returned exactly once, regardless of its other columns.
        """
        self._record(self.pending(files, text))
        findings_df = stage_and_clean_shuffle(self._findings(), "findings")
        joined = skew_join(
            pack_original_columns(files, blob=_content_hash(text)),
            findings_df,
            ["blob"],
        )
        return restore(
            joined,
            findings=F.coalesce(
                "findings", F.array().cast(findings_df.schema["findings"].dataType)
            ),
        )

    def pending(self, files: DataFrame, text: str = "text") -> DataFrame:
        """Return each distinct ``blob`` that needs scanning, with its ``text`` and unapplied rule ``versions``.

        A non-empty ledger is first queried by content hash only. If the pending hashes can be broadcast, as after a
        small change to a large history, already scanned texts are filtered out before the shuffle. With an empty
        ledger every blob is pending, and only duplicate texts need to be shuffled.
        """
        blobs = files.select(
            _content_hash(text).alias("blob"), text_or_empty(text).alias("text")
        )
        if not self.table.batches():
            return _deduplicate_blobs(blobs).withColumn("versions", self._versions)

        applied_versions = (
            self.table.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("versions")).alias("met"))
        )
        missing_versions = F.coalesce(
            F.array_except(self._versions, "met"), self._versions
        ).alias("versions")
        pending_df = (
            blobs.select("blob")
            .distinct()
            .join(applied_versions, "blob", "left")
            .select("blob", missing_versions)
        )
        pending_df = stage_and_clean_shuffle(
            pending_df.filter("size(versions) > 0"), "due"
        )
        if fits_broadcast(pending_df.select("blob")):
            blobs = blobs.join(
                F.broadcast(pending_df.select("blob")), "blob", "left_semi"
            )
        return blobs.dropDuplicates(["blob"]).join(pending_df, "blob")

    def _record(self, pending_df: DataFrame) -> None:
        """Scan the :meth:`pending` (blob, version) pairs and append the results as one batch."""
        matches = F.flatten(F.array_compact(F.array(*map(_matches, self._rules))))
        # Spark does not return match offsets, so derive them from a cumulative sum of gap and match lengths.
        running_window = Window.partitionBy("blob", "version").orderBy("number")
        end, byte_end = (
            F.sum(F.col(f"gap_{unit}") + F.col(unit)).over(running_window)
            for unit in ("chars", "bytes")
        )
        finding = F.struct(
            end - F.col("chars"), end, byte_end - F.col("bytes"), byte_end, "version"
        ).cast(_FINDING_TYPE)
        scanned = (
            pending_df.select("blob", "versions", F.inline_outer(matches))
            .select(
                "blob", "versions", F.when(F.col("passes"), finding).alias("finding")
            )
            .groupBy("blob", "versions")
            .agg(F.collect_list("finding").alias("findings"))
        )
        self.table.append(scanned, max(self.table.batches(), default=-1) + 1)

    def _findings(self) -> DataFrame:
        """Return each blob's sorted findings for the current rules, omitting blobs with none."""
        kinds = F.array(*(F.lit(rule.kind) for rule in self._rules))
        ordered = F.sort_array(
            F.collect_list(
                F.struct("start", "rule", "end", "byte_start", "byte_end", "kind")
            )
        )
        return (
            self.table.read()
            .select("blob", F.inline("findings"))
            .withColumn(
                "rule", F.array_position(self._versions, F.col("version")).cast("int")
            )
            .filter("rule > 0")
            .withColumn("kind", F.element_at(kinds, F.col("rule")))
            .groupBy("blob")
            .agg(
                F.transform(ordered, lambda finding: finding.dropFields("rule")).alias(
                    "findings"
                )
            )
        )


def redact_findings(
    text: str = "text", findings: str = "findings", marker: str = "[REDACTED]"
) -> Column:
    """Replace each run of adjacent or overlapping findings in the text with ``marker``. Nulls are preserved."""
    findings_col = F.col(findings)
    doc_bytes = text_bytes(text)
    clean_ranges = spans.complement_ranges(
        findings_col["byte_start"], findings_col["byte_end"], F.length(doc_bytes)
    )
    return F.when(
        F.size(findings_col) > 0,
        spans.join_ranges(doc_bytes, clean_ranges, marker).cast("string"),
    ).otherwise(F.col(text))


def _content_hash(text: str) -> Column:
    return F.unhex(F.sha2(text_bytes(text), 256))


def _deduplicate_blobs(blobs: DataFrame) -> DataFrame:
    """Deduplicate by ``blob``. Unique texts skip the shuffle if the duplicate hashes are small enough to broadcast.

    A 64-bit hash is sufficient here: texts whose hashes collide are shuffled unnecessarily, but both are kept.
    """
    hashed = blobs.withColumn("hash", F.xxhash64("text"))
    duplicate_hashes = stage_and_clean_shuffle(
        hashed.groupBy("hash").count().filter("count > 1").select("hash"),
        "repeated-texts",
    )
    if not fits_broadcast(duplicate_hashes):
        return blobs.dropDuplicates(["blob"])
    if duplicate_hashes.isEmpty():
        return blobs
    unique_df, duplicates_df = (
        hashed.join(F.broadcast(duplicate_hashes), "hash", how).drop("hash")
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(["blob"]))


def _matches(rule: Rule) -> Column:
    """Return the lengths of each match and its preceding gap, or null if the rule is not pending or does not match."""
    pattern = F.lit(rule.pattern)
    full_matches, captures = (
        F.regexp_extract_all("text", pattern, group) for group in (0, rule.group)
    )
    entries = F.arrays_zip(
        full_matches.alias("match"),
        captures.alias("checked"),
        F.split("text", rule.pattern).alias("gap"),
    )

    def build_match_struct(entry: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("version"),
            index.alias("number"),
            (F.length(entry["checked"]) >= rule.min_length).alias("passes"),
            F.length(entry["match"]).alias("chars"),
            F.length(entry["gap"]).alias("gap_chars"),
            F.octet_length(entry["match"]).alias("bytes"),
            F.octet_length(entry["gap"]).alias("gap_bytes"),
        )

    should_scan = F.array_contains("versions", rule.version)
    if rule.hint:
        should_scan &= F.col("text").rlike(rule.hint)
    matched = F.filter(entries, lambda entry: entry["match"].isNotNull())
    return F.when(
        should_scan & F.col("text").rlike(rule.pattern),
        F.transform(matched, build_match_struct),
    )
