"""Detect and redact credentials in documents using only built-in Spark functions.

Regular expressions find candidates. Each candidate's value is hashed, and the distinct repositories and
owners per hash are counted across the corpus. A value shared by many owners is treated as an example copied
from documentation; a random-looking value with a single owner is likely a live credential. The raw values
are never shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrove.llm.corpus import row_key, unique_column_name, sanitize_text
from riskgrove.operators.joins import lookup_join
from riskgrove.workspace import materialize

EXAMPLE = "example"
LIVE = "live"
UNCERTAIN = "uncertain"


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule for candidate secrets. Its matches are leftmost and non-overlapping.

    Attributes:
        name: The ``kind`` reported in findings.
        pattern: A Java regular expression that matches only ASCII and ends with the secret value.
        value_group: The capture group that contains the value.
        min_length: Matches with a shorter value are dropped.
        always_reported: If false, a match is reported only when it is classified as live.
    """

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    always_reported: bool = True


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
    # A long token that mixes upper case, lower case and digits, like most API keys.
    SecretPattern(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*?\d)(?=[\w+/-]*?[A-Z])(?=[\w+/-]*?[a-z])[\w+/-]+",
        always_reported=False,
    ),
)
# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx"
_MIN_DISTINCT_CHARACTERS = 8


@dataclass(frozen=True)
class OwnershipConfig:
    """SQL expressions for a document's repository and owner, and the owner count at which a value is an example.

    By default, the repository is ``source`` and the owner is its prefix before the first slash. All null
    repositories count as one, and so do all null owners.
    """

    repository: str = "source"
    owner: str = "substring_index(source, '/', 1)"
    example_owners: int = 3


def _annotate_matches(rule_index: int, text: Column, matches: Column) -> Column:
    """Annotate one rule's ``matches``, including each one's character and byte end offset relative to the previous."""
    rule = SECRET_PATTERNS[rule_index]

    def annotate_match(pair: Column) -> Column:
        value = (
            F.regexp_extract(pair["found"], rule.pattern, rule.value_group)
            if rule.value_group
            else pair["found"]
        )
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            F.lit(rule_index).alias("kind_no"),
            (F.length(pair["gap"]) + F.length(pair["found"])).alias("advance"),
            (F.octet_length(pair["gap"]) + F.octet_length(pair["found"])).alias(
                "byte_advance"
            ),
            F.length(pair["found"]).alias("length"),
            F.length(value).alias("value_length"),
            F.when(
                F.length(value) >= rule.min_length, F.unhex(F.sha2(value, 256))
            ).alias("value_hash"),
            (has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_PATTERN)).alias(
                "looks_random"
            ),
        )

    gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
    pairs = F.arrays_zip(gaps.alias("gap"), matches.alias("found"))
    return F.when(F.size(matches) > 0, F.transform(pairs, annotate_match)).otherwise(
        F.array()
    )


def _scan(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Scan the texts once and materialize each row's key, repository, owner and ``matches``."""
    ownership_cols = [
        F.expr(ownership.repository).alias("repository"),
        F.expr(ownership.owner).alias("owner"),
    ]
    match_cols = {
        rule.name: F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        for rule in SECRET_PATTERNS
    }
    matches = F.concat(
        *(
            _annotate_matches(index, F.col("text"), F.col(rule.name))
            for index, rule in enumerate(SECRET_PATTERNS)
        )
    )
    scanned = docs.select(row_key(), sanitize_text(), *ownership_cols).withColumns(
        match_cols
    )
    return materialize(
        scanned.select("key", "repository", "owner", matches.alias("matches")),
        "matches",
    )


def _classify_matches(scanned: DataFrame, min_example_owners: int) -> DataFrame:
    """Assign verdicts and return one row per reported match for each distinct key."""
    matches = scanned.selectExpr("*", "posexplode(matches) AS (place, found)")
    ownership_counts = (
        matches.select("found.value_hash", "owner", "repository")
        .filter("value_hash IS NOT NULL")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    window = Window.partitionBy("key", "kind_no").orderBy("place")
    candidates = (
        matches.select("key", "place", "found.*")
        .distinct()
        .withColumns(
            {
                "stop": F.sum("advance").over(window),
                "byte_stop": F.sum("byte_advance").over(window),
            }
        )
        .filter("value_hash IS NOT NULL")
    )
    verdict = (
        F.when(F.col("n_owners") >= min_example_owners, EXAMPLE)
        .when(F.expr("n_owners = 1 AND looks_random"), LIVE)
        .otherwise(UNCERTAIN)
    )
    always_reported = F.lit([rule.always_reported for rule in SECRET_PATTERNS])[
        F.col("kind_no")
    ]
    return (
        lookup_join(
            materialize(candidates, "candidates"),
            materialize(ownership_counts, "holders"),
            ["value_hash"],
            "key",
        )
        .withColumns(
            {
                "verdict": verdict,
                "kind": F.lit([rule.name for rule in SECRET_PATTERNS])[
                    F.col("kind_no")
                ],
            }
        )
        .withColumns(
            {
                "start": F.expr("stop - length"),
                "value_start": F.expr("stop - value_length"),
            }
        )
        .filter(always_reported | (F.col("verdict") == LIVE))
    )


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and all ``secrets`` in its text, sorted by start, then ``SECRET_PATTERNS`` order.

    Each secret has a ``kind``; ``start``, ``value_start`` and exclusive ``stop`` offsets in code points; the
    ``n_repositories`` and ``n_owners`` that share its value; and a ``verdict``: example, live or uncertain.

    Each input row produces one output row, even with null or duplicate ids. Duplicates within a repository
    count once. A null or empty text has no secrets. Empty input returns no rows.
    """
    scanned = _scan(docs, ownership)
    secret = F.struct(
        "start",
        "kind_no",
        "kind",
        "value_start",
        "stop",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    findings = (
        _classify_matches(scanned, ownership.example_owners)
        .groupBy("key")
        .agg(F.collect_list(secret).alias("secrets"))
    )
    joined = lookup_join(
        scanned.select("key"),
        materialize(findings, "secrets"),
        ["key"],
        spread_by="key",
        how="left",
    )
    return joined.select(
        "key.doc_id", F.coalesce(F.sort_array("secrets"), F.array()).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace every secret value not classified as an example with ``mask``. Overlapping values share one mask.

    All rows and columns are preserved, and texts with nothing to redact, including nulls, are unchanged.
    If an ``n_chars`` column exists, it is recomputed for the redacted rows.
    """
    key_col, spans_col, bytes_col = (
        unique_column_name(docs, name) for name in ("key", "cuts", "encoded")
    )
    preceding = (
        Window.partitionBy("key")
        .orderBy("value_start", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Use byte offsets. With code point offsets, Spark would rescan the text from the start for every span.
    redaction_spans = (
        _classify_matches(_scan(docs, ownership), ownership.example_owners)
        .filter(F.col("verdict") != EXAMPLE)
        .selectExpr(
            "key",
            "kind_no",
            "byte_stop - value_length AS value_start",
            "byte_stop AS stop",
        )
        .withColumn("hidden_to", F.coalesce(F.max("stop").over(preceding), F.lit(0)))
        .groupBy(F.col("key").alias(key_col))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("value_start", "hidden_to", "stop"))
            ).alias(spans_col)
        )
    )

    def redact_segment(span: Column) -> Column:
        gap_bytes = span.value_start - span.hidden_to
        return F.when(
            gap_bytes >= 0,
            F.concat(
                F.substr(bytes_col, span.hidden_to + 1, gap_bytes).cast("string"),
                F.lit(mask),
            ),
        )

    suffix = F.substr(bytes_col, F.array_max(F.col(spans_col).stop) + 1).cast("string")
    redacted = F.concat(
        F.array_join(F.transform(spans_col, redact_segment), ""), suffix
    )
    needs_redaction = F.col(spans_col).isNotNull()
    result = lookup_join(
        docs.withColumn(key_col, row_key()),
        materialize(redaction_spans, "cuts"),
        [key_col],
        spread_by=key_col,
        how="left",
    )
    result = result.withColumn(
        bytes_col, F.when(needs_redaction, sanitize_text().cast("binary"))
    )
    result = result.withColumn(
        "text", F.when(needs_redaction, redacted).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn(
            "n_chars", F.when(needs_redaction, length).otherwise(F.col("n_chars"))
        )
    return result.drop(key_col, spans_col, bytes_col)
