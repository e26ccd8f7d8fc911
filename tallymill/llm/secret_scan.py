"""Incremental secret scanning across all file versions, deduplicated by content hash.

Texts are keyed by SHA-256 and rules by a digest of their definition. The ledger is a Parquet table that
records the rule versions applied to each blob and their matches; it stores offsets, never the secrets.
A run scans only the (blob, rule) pairs missing from the ledger, so new content is scanned with every
rule and a changed rule is rerun on all content. Ledger rows are independent, so an interrupted run
loses progress but leaves the ledger consistent.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallymill.llm.columns import wrap_row, let, unwrap_row, text_or_empty
from tallymill.llm.spreading import salted_join
from tallymill.operators.membership import split_by_bloom_filter
from tallymill.storage import path_exists, require_plain_path

_SPANS_TYPE = "array<struct<rule_version: string, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = f"blob string, rule_versions array<string>, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex `pattern`.

    Capture `group` must have at least `min_length` characters. The pattern must not match empty text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A digest that changes whenever the rule definition changes."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids and long hexadecimal keys.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials identifiable by their published formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{11,31}-----)?",
    ),
    Rule("service_token", r"(gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)
STANDARD_RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    file_versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Update the ledger at `ledger_path` and return `file_versions` with their findings.

    `file_versions` has a `text` column and any provenance columns, such as a path and a revision.
    Every row, including duplicates, is returned with its content hash (`blob`) and `findings`: an array
    of `kind`, `start` and exclusive `end` offsets in code points, sorted by start and then rule order.
    Null text is treated as empty and has no findings. Empty input produces empty output.
    """
    update_ledger(file_versions, ledger_path, rules)
    ledger_matches = read_ledger(file_versions.sparkSession, ledger_path).filter(
        size("spans") > 0
    )
    blob_findings = ledger_matches.groupBy("blob").agg(
        flatten(collect_list("spans")).alias("spans")
    )
    blob_findings = blob_findings.select(
        "blob", _spans_to_findings(col("spans"), rules).alias("findings")
    )
    joined = salted_join(
        wrap_row(file_versions, blob=_content_hash()), blob_findings, "blob"
    )
    return unwrap_row(joined, blob=col("blob"), findings=coalesce("findings", array()))


def update_ledger(
    file_versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = STANDARD_RULES
) -> None:
    """Scan the (text, rule) pairs missing from the ledger and append the results."""
    if not rules:
        raise ValueError("expected at least one rule")
    scan_history = read_ledger(file_versions.sparkSession, ledger_path).groupBy("blob")
    scan_history = scan_history.agg(
        flatten(collect_list("rule_versions")).alias("seen_by")
    )
    pending_rules = array_except(
        lit([rule.version for rule in rules]), coalesce("seen_by", array())
    )

    def get_pending_blobs(blobs: DataFrame) -> DataFrame:
        joined = blobs.dropDuplicates(["blob"]).join(scan_history, "blob", "left")
        return joined.withColumn("rule_versions", pending_rules).filter(
            size("rule_versions") > 0
        )

    texts = file_versions.select(
        _content_hash().alias("blob"), text_or_empty().alias("text")
    )
    if path_exists(file_versions.sparkSession, ledger_path):
        # Prefilter on content hashes alone to avoid shuffling texts that were already scanned.
        texts, _ = split_by_bloom_filter(
            texts, get_pending_blobs(texts.select("blob")), xxhash64("blob")
        )
    spans = [
        when(
            array_contains("rule_versions", rule.version),
            _find_match_spans(col("text"), rule),
        )
        for rule in rules
    ]
    scanned = get_pending_blobs(texts).select(
        "blob", "rule_versions", flatten(array_compact(array(*spans))).alias("spans")
    )
    scanned.write.mode("append").parquet(ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return one row per scan of a `blob`, with the `rule_versions` applied and the `spans` matched."""
    if not path_exists(spark, require_plain_path(ledger_path)):
        return spark.range(0).select(
            inline(array().cast(f"array<struct<{_LEDGER_SCHEMA}>>"))
        )
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def _content_hash() -> Column:
    return sha2(text_or_empty(), 256)


def _find_match_spans(text: Column, rule: Rule) -> Column:
    """Return the spans matching `rule`, or null. End offsets are prefix sums of gap and match lengths."""

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: (length(gap) + length(match)).cast("long")
        )
        spans = zip_with(
            _prefix_sums(segment_lengths, size(matches)),
            matches,
            lambda end, match: struct(
                lit(rule.version).alias("rule_version"),
                (end - length(match)).alias("start"),
                end.alias("end"),
            ),
        )
        values = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        valid_spans = zip_with(
            spans,
            values,
            lambda span, value: when(length(value) >= rule.min_length, span),
        )
        return when(size(matches) > 0, array_compact(valid_spans))

    return let(regexp_extract_all(text, lit(rule.pattern), 0), compute_spans)


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending would copy the array once per element."""
    strides = transform(
        sequence(lit(0), floor(log2(count)).cast("int")),
        lambda n: F.pow(2, n).cast("int"),
    )
    return aggregate(
        strides,
        values.cast("array<bigint>"),
        lambda sums, stride: transform(
            sums, lambda value, i: value + zeroifnull(get(sums, i - stride))
        ),
    )


def _spans_to_findings(spans: Column, rules: Sequence[Rule]) -> Column:
    """Return sorted findings for the current `rules`, deduplicating spans recorded by multiple runs."""
    rule_versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])
    indexed_spans = transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"),
            array_position(rule_versions, span["rule_version"])
            .cast("int")
            .alias("rule"),
            span["end"].alias("end"),
        ),
    )
    current_spans = let(
        sort_array(F.filter(indexed_spans, lambda span: span["rule"] > 0)),
        lambda sorted_spans: F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
        ),
    )
    return transform(
        current_spans,
        lambda span: struct(
            element_at(kinds, span["rule"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
