"""Incremental secret scanning across all file versions, using only built-in DataFrame functions.

Each distinct text (a *blob*) is identified by its SHA-256 digest, and each rule by a hash of its definition (its
*version*). A ledger records which rule versions have been applied to which blobs, along with the findings. A scan
deduplicates blobs, processes only the pairs missing from the ledger, and joins all findings back to every row.
Unchanged files, duplicates and reverts therefore only need hashing, and adding a rule runs only the new pattern.

The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from forecourt.llm.frames import checkpoint_and_clean_shuffle, spread, unpack_doc
from forecourt.operators.joins import lookup
from forecourt.runtime import files
from forecourt.runtime.scratch import new_scratch_path
from forecourt.sources.tables import empty_dataframe


class SecretRule(NamedTuple):
    """A regex rule for one kind of secret. Matches are leftmost and non-overlapping; spans cover the full match.

    Matches whose capture ``group`` (0 for the full match) is shorter than ``min_length`` are then filtered out.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of all the rule's fields, so that any change invalidates cached findings."""
        return sha256(repr(tuple(self)).encode()).hexdigest()[:16]


# Assignments to names that suggest a secret, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of PEM private keys, JSON web tokens, prefixed service tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\w+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)

RULES = BASE_RULES + FORMAT_RULES

# Join key identifying a file version. Unlike the digest, it distributes duplicate texts across partitions.
_KEY_COLUMNS = ["path_hash", "text_hash"]
_LEDGER_SCHEMA = "blob binary, versions array<string>, findings array<struct<version: string, start: long, end: long>>"


class SecretLedger:
    """A Parquet table of scan results. Without a ``path``, it lasts only for the lifetime of the application.

    The table is append-only and each row is self-contained, so interrupted or concurrent scans can at worst
    scan a blob twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[SecretRule] = RULES,
    ):
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self._spark = spark
        self._path = path or new_scratch_path(spark)
        self._rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules])

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the rule ``versions`` applied and their ``findings``."""
        if not files.exists(self._spark, self._path):
            return empty_dataframe(self._spark, _LEDGER_SCHEMA)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._path)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Update the ledger and add ``spans`` to every row of ``docs``.

        ``doc_id`` may be a path and may repeat across versions of a file. A span has a ``kind``, a ``start`` and an
        exclusive ``end``, as zero-based code point offsets. Spans are sorted by start, then by rule order; spans of
        different kinds may overlap. Null text is treated as empty, and duplicate rows are preserved.
        """
        return unpack_doc(self._with_spans(docs), spans=col("spans"))

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace each secret, or group of overlapping secrets, in ``docs`` with ``mask``.

        All rows are preserved. Null texts and texts without secrets are unchanged.
        """
        return unpack_doc(
            self._with_spans(docs),
            text=_mask_spans(col("doc.text"), col("spans"), mask),
        )

    def _with_spans(self, docs: DataFrame) -> DataFrame:
        text_hash = xxhash64(coalesce("text", lit("")))
        keyed_docs = (
            spread(docs)
            .select(xxhash64("doc_id"), text_hash, struct("*"))
            .toDF(*_KEY_COLUMNS, "doc")
        )
        texts = keyed_docs.select(
            *_KEY_COLUMNS, coalesce("doc.text", lit("")).alias("text")
        )
        digests = checkpoint_and_clean_shuffle(
            texts.select(*_KEY_COLUMNS, unhex(sha2("text", 256)).alias("blob"))
        )
        unscanned = checkpoint_and_clean_shuffle(self._unseen(digests))
        if not unscanned.isEmpty():
            blobs = texts.join(unscanned, _KEY_COLUMNS).dropDuplicates(_KEY_COLUMNS)
            self._read_blobs(blobs).write.mode("append").parquet(self._path)
        findings = lookup(
            digests, checkpoint_and_clean_shuffle(self._spans()), "blob", how="inner"
        )
        findings = checkpoint_and_clean_shuffle(
            findings.select(*_KEY_COLUMNS, "spans").distinct()
        )
        return keyed_docs.join(findings, _KEY_COLUMNS, "left").withColumn(
            "spans", coalesce("spans", array())
        )

    def _unseen(self, digests: DataFrame) -> DataFrame:
        """Return each ``blob`` that needs scanning, with its pending rule ``versions`` and one row's join key."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("versions")).alias("seen"))
        )
        blobs = (
            digests.groupBy("blob")
            .agg(*[F.min(name).alias(name) for name in _KEY_COLUMNS])
            .join(scanned, "blob", "left")
        )
        pending_versions = array_except(self._versions, coalesce("seen", array()))
        return blobs.select(
            *_KEY_COLUMNS, "blob", pending_versions.alias("versions")
        ).filter(size("versions") > 0)

    def _read_blobs(self, blobs: DataFrame) -> DataFrame:
        """Scan ``blobs`` and return new ledger rows.

        Spark does not expose match offsets, so they are computed as a running sum of gap and match lengths.
        """
        matches = blobs.select(
            "blob",
            "versions",
            inline_outer(concat(*map(_find_rule_matches, self._rules))),
        )
        window = (
            Window.partitionBy("blob", "version")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = matches.repartition("blob").withColumn(
            "end", F.sum(col("gap") + col("length")).over(window)
        )
        finding = struct("version", (col("end") - col("length")).alias("start"), "end")
        return with_offsets.groupBy("blob", "versions").agg(
            collect_list(when(col("holds"), finding)).alias("findings")
        )

    def _spans(self) -> DataFrame:
        """Return the ``spans`` found by the current rules for each ``blob``, omitting blobs without any."""
        findings = self.entries().select("blob", inline("findings"))
        rule_no = array_position(self._versions, col("version"))
        current_findings = findings.withColumn("rule_no", rule_no).filter("rule_no > 0")
        kind = lit([rule.kind for rule in self._rules])[
            (col("rule_no") - 1).cast("int")
        ].alias("kind")
        sortable_span = struct(
            "start", "rule_no", struct(kind, "start", "end").alias("span")
        )
        return current_findings.groupBy("blob").agg(
            sort_array(collect_set(sortable_span))["span"].alias("spans")
        )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return an array of matches for ``rule``, or an empty array if the rule is not pending for the blob.

    Each match has its ``length``, the preceding ``gap`` and a ``holds`` flag for the minimum length check.
    """
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["whole"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("holds"),
        )

    is_pending = array_contains("versions", rule.version)
    return when(
        is_pending & rlike("text", pattern), transform(parts, build_match_struct)
    ).otherwise(array())


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def build_state(redacted: Column, end: Column) -> Column:
        return struct(redacted.alias("done"), end.cast("int").alias("end"))

    def mask_span(state: Column, span: Column) -> Column:
        gap = (span["start"] - state["end"]).cast("int")
        redacted = concat(
            state["done"], substring(text, state["end"] + 1, gap), lit(mask)
        )
        return build_state(
            when(gap >= 0, redacted).otherwise(state["done"]),
            greatest(state["end"], span["end"]),
        )

    def append_remainder(state: Column) -> Column:
        return concat(state["done"], substr(text, state["end"] + 1))

    return when(
        size(spans) > 0,
        aggregate(spans, build_state(lit(""), lit(0)), mask_span, append_remainder),
    ).otherwise(text)
