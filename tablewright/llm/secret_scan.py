"""Credential detection, including multi-part credentials whose parts look harmless in isolation.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches of strong rules
are always reported. Weak rules match usernames, short passwords and hosts, which are reported only
when a complementary part occurs nearby in the same paragraph. The proximity check is a range join,
rewritten as an equi-join by dividing each text into fixed-width bins.

All logic uses native Spark expressions; no Python runs on the executors.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.catalog import read_table
from tablewright.llm.rows import unnest_columns, nest_columns
from tablewright.llm.steps import materialize_lookup, materialize_step
from tablewright.llm.texts import replace_spans, document_key, let, text_or_empty

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_MATCH_DISTANCE = 200
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule for one kind of credential part. Matches are leftmost and non-overlapping.

    ``value`` is the capture group containing the sensitive text, and must end where the match ends.
    Matches whose value is shorter than ``min_length`` are dropped. ``clues`` is an optional
    prefilter: every match must contain one of these substrings, so texts without any are skipped.
    """

    kind: str
    role: str | None
    pattern: str
    value: int = 0
    min_length: int = 1
    strong: bool = False
    clues: Sequence[str] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_BASE64 = "[A-Za-z0-9+/]"

RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        value=2,
        min_length=8,
        strong=True,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", strong=True, clues=("AKIA",)
    ),
    DetectionRule("hex", SECRET, r"[0-9a-f]{32,}", strong=True),
    DetectionRule(
        "login",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|uid|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}"
        r"([\w.@-]+)",
        value=1,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        "passcode",
        SECRET,
        rf"(?i)(?<![a-z])(?:(?:pass|pwd|pin|passphrase){_ASSIGNMENT_PATTERN}"
        rf"|(?:password|passwd|secret|token){_ASSIGNMENT_PATTERN}(?![A-Za-z0-9+/_.=-]{{8}}))"
        r"""([^\s"',;\[]+)""",
        value=1,
        min_length=4,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        "userinfo",
        SECRET,
        r"(?<=://)[^\s:/@]+:([^\s/@\[]+)(?=@)",
        value=1,
        clues=("://",),
    ),
    DetectionRule(
        "key",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))"
        rf"(?={_BASE64}*[A-Z])(?={_BASE64}*[a-z]){_BASE64}{{40}}",
    ),
    DetectionRule(
        "url",
        ENDPOINT,
        r"\b[a-z][a-z0-9+]{1,15}://(?:[^\s/@]+@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
        value=1,
        clues=("://",),
    ),
    DetectionRule(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z0-9+]+://)"
        r"([a-z0-9.-]*[a-z0-9](?::[0-9]+)?)",
        value=1,
        clues=_ASSIGNMENT_OPERATORS,
    ),
)

_SCOPE_BREAK_RULE = DetectionRule("blank line", None, r"\n[\x20\t\r]*\n")
_SPAN_FIELDS = (
    "start",
    "rule",
    "end",
    "kind",
    "role",
    "strong",
    "value_from",
    "value_to",
)


def find_secret_spans(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    reach: int = MAX_MATCH_DISTANCE,
) -> DataFrame:
    """Return one row per reported match in each distinct document, identified by ``key``.

    ``start`` and ``end`` are the code point offsets of the full match; ``value_from`` and
    ``value_to`` are the byte offsets of its value. ``partners`` lists the roles of complementary
    matches within ``reach`` code points in the same paragraph. A secret complements the other two
    roles.
    """
    candidates = materialize_step(_find_candidate_matches(docs, rules))
    left = _explode_to_range_bins(candidates, reach, margin=reach).alias("here")
    right = _explode_to_range_bins(candidates, reach, margin=0).alias("there")
    paired_matches = (
        left.join(right, ["key", "scope", "cell"])
        .where((F.col("here.role") == SECRET) != (F.col("there.role") == SECRET))
        .where(F.col("there.start") <= F.col("here.end") + reach)
        .where(F.col("here.start") <= F.col("there.end") + reach)
        .select(
            "key",
            *(f"here.{name}" for name in _SPAN_FIELDS),
            F.col("there.role").alias("partner"),
        )
    )
    strong_matches = candidates.where("strong").select("key", *_SPAN_FIELDS)
    return (
        paired_matches.unionByName(strong_matches, allowMissingColumns=True)
        .groupBy("key", *_SPAN_FIELDS)
        .agg(F.sort_array(F.collect_set("partner")).alias("partners"))
    )


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    reach: int = MAX_MATCH_DISTANCE,
) -> DataFrame:
    """Add a ``secrets`` array of :func:`find_secret_spans` results, sorted by start, then rule.

    The array is empty for null, empty and clean texts. Duplicate rows get identical arrays.
    """
    findings = (
        find_secret_spans(docs, rules, reach)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_SPAN_FIELDS, "partners"))).alias(
                "secrets"
            )
        )
    )
    joined = nest_columns(docs, key=document_key()).join(
        materialize_lookup(findings), "key", "left"
    )
    return unnest_columns(joined, secrets=F.coalesce("secrets", F.array()))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    reach: int = MAX_MATCH_DISTANCE,
) -> DataFrame:
    """Replace each reported value with ``REDACTED``, leaving clean and null texts unchanged."""
    span_window = Window.partitionBy("key").orderBy("value_from", "value_to", "rule")
    prev_max_end = F.max("value_to").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    masks = (
        find_secret_spans(docs, rules, reach)
        .withColumn("is_apart", F.col("value_from") > prev_max_end)
        .withColumn("run", F.count_if("is_apart").over(span_window))
        .groupBy("key", "run")
        .agg(F.min("value_from").alias("start"), F.max("value_to").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("masks"))
    )
    joined = nest_columns(docs, key=document_key()).join(
        materialize_lookup(masks), "key", "left"
    )
    text = F.col("row.text")
    masked = replace_spans(text.cast("binary"), F.col("masks"), REDACTED).cast("string")
    redacted = F.when(F.col("masks").isNull(), text).otherwise(masked)
    return unnest_columns(
        joined.withColumn("row", F.col("row").withField("text", redacted))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong spans, and all spans as kind:start:end."""
    secrets = F.col("secrets")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(secrets, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES if rule.strong),
        F.sha2(format_spans(F.filter(secrets, lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
    )


def _find_candidate_matches(
    docs: DataFrame, rules: Sequence[DetectionRule]
) -> DataFrame:
    """Return every candidate match with its offsets and its paragraph index, ``scope``.

    Spark's regex extraction returns no offsets, so they are computed as running sums of the match
    and gap lengths. Each window partition contains matches from a single document.
    """
    text = text_or_empty()
    rule_matches = F.concat(
        *(_matches(text, rule, index) for index, rule in enumerate(rules))
    )
    scope_breaks = _matches(text, _SCOPE_BREAK_RULE, len(rules))
    all_matches = let(
        rule_matches,
        lambda matches: F.when(F.size(matches) > 0, F.concat(matches, scope_breaks)),
    )
    rule_window = Window.partitionBy("key", "rule").orderBy("ordinal")
    doc_window = Window.partitionBy("key").orderBy("start")
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.inline(all_matches))
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum("advance").over(rule_window))
        .withColumn("value_to", F.sum("byte_advance").over(rule_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("value_from", F.col("value_to") - F.col("value_bytes"))
        .withColumn("scope", F.count_if(F.col("role").isNull()).over(doc_window))
        .where(F.col("role").isNotNull() & F.col("is_long_enough"))
        .select("key", "scope", *_SPAN_FIELDS)
    )


def _matches(text: Column, rule: DetectionRule, rule_index: int) -> Column:
    """Return the length of each match and its end offset relative to the previous match's end."""

    def measure_match(item: Column, ordinal: Column) -> Column:
        consumed = F.concat(item.gap, item.match)
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).cast("string").alias("role"),
            F.lit(rule.strong).alias("strong"),
            ordinal.alias("ordinal"),
            F.length(consumed).alias("advance"),
            F.octet_length(consumed).alias("byte_advance"),
            F.length(item.match).alias("length"),
            F.octet_length(item.value).alias("value_bytes"),
            (F.length(item.value) >= rule.min_length).alias("is_long_enough"),
        )

    def measure_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.value)
        items = F.arrays_zip(gaps, matches, values)
        named_items = items.cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return F.when(F.size(matches) > 0, F.transform(named_items, measure_match))

    match_info = let(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0), measure_matches
    )
    if rule.clues:
        match_info = F.when(
            reduce(operator.or_, map(text.contains, rule.clues)), match_info
        )
    return F.coalesce(match_info, F.array())


def _explode_to_range_bins(matches: DataFrame, reach: int, margin: int) -> DataFrame:
    """Emit one row for each bin that a match overlaps when padded by ``margin``."""
    bin_width = max(reach, 1)
    first_bin = F.floor((F.col("start") - margin) / bin_width)
    last_bin = F.floor((F.col("end") + margin) / bin_width)
    return matches.withColumn("cell", F.explode(F.sequence(first_bin, last_bin)))
