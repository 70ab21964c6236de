"""Find secrets in every version of every path, scanning each distinct text once per rule version.

The ledger is a directory of Parquet files, keyed by the SHA-256 of each text, that records which
rule versions have been applied and their findings. It stores offsets, never the secrets. Rows are
self-contained and writes are append-only, so an interrupted run can safely be retried.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    element_at,
    flatten,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from farspan.llm.batches import derive_columns
from farspan.llm.text import wrap_rows_in_struct, sanitize_text
from farspan.plans.cluster import materialize_parquet
from farspan.plans.joins import lookup_join
from farspan.sources.files import ensure_dir

_FINDINGS_SCHEMA = (
    "findings array<struct<rule_version: bigint, start: bigint, end: bigint,"
    " secret_start: bigint, secret_end: bigint>>"
)
_LEDGER_SCHEMA = f"blob binary, rule_versions array<bigint>, {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """A regex, valid in both Python and RE2, whose capture ``group`` is the secret.

    Matches are leftmost and non-overlapping. Secrets shorter than ``min_length`` are dropped.
    A finding spans the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> int:
        """A 64-bit hash of the rule's fields, which changes whenever the rule does."""
        # Hash ``whole_match`` only if set, so ledgers that predate the field stay valid.
        settings = astuple(self) if self.whole_match else astuple(self)[:-1]
        fingerprint = hashlib.sha256(repr(settings).encode()).digest()
        return int.from_bytes(fingerprint[:8], signed=True)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the code point offsets of each secret in ``text``, with the end exclusive."""
        return [finding[2:] for finding in self.findings(text)]

    def findings(self, text: str) -> list[tuple[int, int, int, int]]:
        """Return ``(start, end, secret_start, secret_end)`` for each finding in ``text``."""
        return [
            (
                *match.span(0 if self.whole_match else self.group),
                *match.span(self.group),
            )
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_length=8,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials in standard formats: PEM keys, JSON web tokens, HTTP headers and URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----",
    ),
    SecretRule("jwt", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})", group=1),
    SecretRule(
        "bearer", r"(?i:authorization: *(?:bearer|basic)) +([\w.~+/=-]{16,})", group=1
    ),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@\[\]]{4,})@", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read ``blob, rule_versions, findings`` for all past scans, creating the ledger if missing."""
    ensure_dir(spark, ledger_path)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan ``versions`` incrementally, update the ledger and return ``keys`` and ``spans`` per row.

    ``keys`` identify a version of ``text``, such as a path and a commit; they may be null or
    duplicated. ``spans`` lists ``kind, start, end``, sorted by start and then by position in
    ``rules``. It is empty if the text is null or has no secrets. Findings from rules no longer in
    use are excluded. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    entries = _record(versions, ledger_path, rules, keys)
    with_spans = lookup_join(
        entries,
        _spans_by_blob(versions.sparkSession, ledger_path, rules),
        ["blob"],
        "left",
    )
    return with_spans.select("name.*", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``docs``, or each group of overlapping secrets, with ``mask``.

    Null texts, texts without secrets and other columns are unchanged, except that ``n_chars`` is
    recomputed for redacted texts. The rest of a match, such as the variable name, is preserved.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and _mask_spans(text, text_spans, mask)
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    _record(docs, ledger_path, rules, ["doc_id"])
    secret_spans = _spans_by_blob(
        docs.sparkSession, ledger_path, rules, secrets_only=True
    )
    with_spans = lookup_join(
        wrap_rows_in_struct(docs, blob=_blob_hash(), text=sanitize_text()),
        secret_spans,
        ["blob"],
        "left",
    )
    text_to_redact = when(col("spans").isNotNull(), col("text"))
    redacted = with_spans.select(
        "row", redact_udf(text_to_redact, "spans").alias("text")
    )
    row = col("row").withField("text", coalesce("text", "row.text"))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        row = row.withField("n_chars", coalesce(length("text"), "row.n_chars"))
    return redacted.select(row.alias("row")).select("row.*")


def _blob_hash() -> Column:
    return unhex(sha2(sanitize_text(), 256))


def _record(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule],
    keys: Sequence[str],
) -> DataFrame:
    """Scan new (blob, rule) pairs, append them to the ledger and return ``name, blob`` per row."""
    if not rules:
        raise ValueError("at least one rule is needed")
    keyed = versions.select(
        struct(*keys).alias("name"), _blob_hash().alias("blob"), "text"
    )
    entries = materialize_parquet(keyed.drop("text"))
    scan_plan = materialize_parquet(
        _plan_pending_scans(
            entries, read_ledger(versions.sparkSession, ledger_path), rules
        )
    )

    # Most rows need the same rules: all on the first run, later none or a newly added one. Join
    # only the rows that differ from this default, which avoids shuffling the texts if few do.
    most_common = (
        scan_plan.groupBy("rule_versions").count().orderBy(desc("count")).first()
    )
    default_rules = lit(most_common.rule_versions if most_common else []).cast(
        "array<bigint>"
    )
    overrides = scan_plan.filter(col("rule_versions") != default_rules)
    texts = lookup_join(
        keyed.withColumn("row", xxhash64("name")), overrides, ["blob", "row"], "left"
    )

    pending_rules = coalesce("rule_versions", default_rules)
    scan_request = struct(
        sanitize_text().alias("text"), pending_rules.alias("wanted")
    ).alias("job")
    to_scan = texts.filter(size(pending_rules) > 0).select(
        "blob", pending_rules.alias("rule_versions"), scan_request
    )
    scanned = derive_columns(
        to_scan,
        "job",
        lambda batch: {"findings": _scan_texts(batch, rules)},
        _FINDINGS_SCHEMA,
    )
    scanned.distinct().write.parquet(ledger_path, mode="append")
    return entries


def _plan_pending_scans(
    entries: DataFrame, scans: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return ``blob, row, rule_versions``, assigning a blob's pending rules to one of its rows."""
    rows = entries.select("blob", xxhash64("name").alias("row")).distinct()
    applied_rules = scans.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    pending_rules = array_except(
        _rule_versions(rules), coalesce("seen", array())
    ).alias("unseen")
    representatives = (
        rows.groupBy("blob")
        .agg(F.min("row").alias("row"))
        .join(applied_rules, "blob", "left")
    )
    assigned = rows.join(
        representatives.select("blob", "row", pending_rules), ["blob", "row"], "left"
    )
    return assigned.select(
        "blob", "row", coalesce("unseen", array()).alias("rule_versions")
    )


def _scan_texts(
    batch: pa.StructArray, rules: Sequence[SecretRule]
) -> list[list[tuple]]:
    """Apply each text's pending rules. Few texts match, so RE2 is used as a fast prefilter."""
    texts, pending_rules = batch.flatten()
    row_indices = np.repeat(np.arange(len(batch)), pending_rules.value_lengths())
    findings = [[] for _ in range(len(batch))]
    for version, rule in {rule.version: rule for rule in rules}.items():
        rows = row_indices[pending_rules.flatten().to_numpy() == version]
        has_match = pc.match_substring_regex(texts.take(rows), rule.pattern)
        for row in rows[has_match.to_numpy(zero_copy_only=False)]:
            findings[row] += [
                (version, *finding) for finding in rule.findings(texts[row].as_py())
            ]
    return findings


def _spans_by_blob(
    spark: SparkSession,
    ledger_path: str,
    rules: Sequence[SecretRule],
    secrets_only: bool = False,
) -> DataFrame:
    """Return ``blob, spans`` for blobs with findings under the current rules."""
    findings = read_ledger(spark, ledger_path).select("blob", inline("findings"))
    if secrets_only:
        # Older ledger files have no secret offsets; their findings span exactly the secret.
        secret_offsets = {
            bound: coalesce(f"secret_{bound}", bound) for bound in ("start", "end")
        }
        findings = findings.withColumns(secret_offsets)
    rank = array_position(_rule_versions(rules), col("rule_version")).cast("int")
    sorted_spans = sort_array(collect_set(struct("start", "rank", "end")))
    kinds = lit([rule.kind for rule in rules])

    def label_span(span: Column) -> Column:
        kind = element_at(kinds, span["rank"]).alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    current_findings = findings.withColumn("rank", rank).filter("rank > 0")
    return current_findings.groupBy("blob").agg(
        transform(sorted_spans, label_span).alias("spans")
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<bigint>")


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            unmasked_parts.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return mask.join([*unmasked_parts, text[cursor:]])
