"""Detect credentials in text using only Spark built-in functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are conclusive on their
own. Weak patterns, such as a username or URL, are common and are reported only when an interval join finds a
complementary part nearby in the same scope.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from platewise.llm.tasks import temp_column_name
from platewise.operators.sizes import broadcast_if_small
from platewise.sources.folders import materialize, scratch_folder


class SecretPattern(NamedTuple):
    """A named regex and the credential part that it matches."""

    name: str
    role: str
    pattern: str


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_REGEX = r"[A-Za-z0-9+/_.=-]+"
_ASSIGN_PATTERN = SecretPattern(
    "assign",
    "secret",
    rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}({_VALUE_REGEX})",
)

# Always reported.
STRONG_PATTERNS = (
    _ASSIGN_PATTERN,
    SecretPattern("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "secret", r"[0-9a-f]{24,}"),
)

# Reported only near a complementary part.
WEAK_PATTERNS = (
    SecretPattern(
        "passphrase",
        "secret",
        rf"(?i)(?<![a-z])(?:pwd|pass|passphrase|pin|key){_ASSIGNMENT_REGEX}[^\s\"',;]+",
    ),
    SecretPattern(
        "key_blob",
        "secret",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))(?=.{0,39}[A-Z]).{40}",
    ),
    SecretPattern(
        "user",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account|client_?id){_ASSIGNMENT_REGEX}[\w.@-]+",
    ),
    SecretPattern(
        "url", "endpoint", r"(?<![a-z0-9+])[a-z][a-z0-9+]{1,19}+://[\w.:@%-]+"
    ),
    SecretPattern(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}[\w.-]++(?!://)(?::\d+)?",
    ),
)

# Assignments with a shorter value are downgraded to weak matches of kind ``SHORT_ASSIGN``.
MIN_STRONG_VALUE_LENGTH = 6
SHORT_ASSIGN = "short_assign"

# A scope ends at a blank line or before a section header such as ``[staging]``.
_SCOPE_BREAK_PATTERN = SecretPattern(
    "break", "break", r"\n[ \t\r]*+(?:\n|\[[^\]\n]{1,80}\])"
)

STRONG_KIND_NAMES = [kind.name for kind in STRONG_PATTERNS]
KIND_NAMES = [*STRONG_KIND_NAMES, SHORT_ASSIGN, *(kind.name for kind in WEAK_PATTERNS)]

_MATCHES_TYPE = (
    "array<struct<pattern:string,role:string,kind:string,place:int,gap:int,length:int>>"
)
_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,linked:boolean>>"


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end, linked)`` spans sorted by start, then ``KIND_NAMES`` order.

    A span covers a full match, as zero-based code point offsets with an exclusive end. Matches of one pattern are
    leftmost and non-overlapping; matches of different patterns may overlap. A secret and an identifier or endpoint
    are ``linked`` if they are in the same scope, do not overlap, and are at most ``reach`` code points apart. Strong
    spans are always reported, and weak spans only when linked. Texts are never truncated.

    Null or empty texts get an empty array. Each row gets the spans of its own text, even if its id is null or
    duplicated. Empty input returns an empty result.
    """
    with scratch_folder(docs.sparkSession, "credential-parts") as scratch:
        parts = materialize(credential_parts(docs), scratch)
        linked = link_credential_parts(parts, reach).select(
            "document", inline(array("secret", "partner"))
        )
        strong = parts.filter(col("kind").isin(STRONG_KIND_NAMES)).select(
            linked.columns
        )
        spans = linked.withColumn("linked", lit(True)).unionByName(
            strong.withColumn("linked", lit(False))
        )
        spans = (
            spans.repartition("document")
            .groupBy(linked.columns)
            .agg(F.max("linked").alias("linked"))
        )
        kind_order = array_position(lit(KIND_NAMES), col("kind"))
        sortable_span = struct(
            "start", kind_order, struct("kind", "start", "end", "linked").alias("span")
        )
        spans_by_doc = materialize(
            spans.groupBy("document").agg(
                sort_array(collect_list(sortable_span))["span"].alias("all")
            )
        )
    key_column = temp_column_name()
    spans_column = temp_column_name()
    joined = docs.join(
        broadcast_if_small(spans_by_doc).toDF(key_column, spans_column),
        _document_key() == col(key_column),
        "left",
    )
    return joined.withColumn(
        "secrets", coalesce(spans_column, array().cast(_SPANS_TYPE))
    ).drop(key_column, spans_column)


def credential_parts(docs: DataFrame) -> DataFrame:
    """Return all strong and weak matches as ``document``, ``scope``, ``role``, ``kind``, ``start`` and ``end``.

    Spark returns regex matches and the gaps between them, but not their offsets. Offsets are computed as a running
    sum of match and gap lengths, so only lengths are shuffled, never the text or a secret. Matches from duplicate
    rows are deduplicated before repartitioning by document.
    """
    kinds = STRONG_PATTERNS + WEAK_PATTERNS
    scanned = docs.select(
        _document_key().alias("document"),
        "text",
        *(_extract_matches(kind).alias(kind.name) for kind in kinds),
    )
    has_matches = greatest(*(size(kind.name) for kind in kinds)) > 0
    scanned = scanned.withColumn(
        _SCOPE_BREAK_PATTERN.name,
        when(has_matches, _extract_matches(_SCOPE_BREAK_PATTERN)),
    )
    matches = scanned.select(
        "document",
        inline(concat(*map(_match_lengths_and_gaps, (*kinds, _SCOPE_BREAK_PATTERN)))),
    )

    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("document", "pattern").orderBy("place")
    )
    with_offsets = (
        matches.distinct()
        .repartition("document")
        .withColumns({"end": end, "start": end - col("length")})
    )
    is_break = col("role") == _SCOPE_BREAK_PATTERN.role
    with_scope = with_offsets.withColumn(
        "scope",
        count_if(is_break).over(Window.partitionBy("document").orderBy("start")),
    )
    return with_scope.filter(~is_break).select(
        "document", "scope", "role", "kind", "start", "end"
    )


def link_credential_parts(parts: DataFrame, reach: int = 200) -> DataFrame:
    """Pair each ``secret`` with every ``partner`` (identifier or endpoint) within ``reach`` in the same scope.

    This is a binned range join: offsets are grouped into bins of width ``reach + 1``, and spans are joined only on
    the bins around their boundaries. The cost is linear rather than quadratic in the number of parts per document.
    """

    def explode_bins(
        df: DataFrame, span_column: str, *bin_specs: tuple[str, str, int]
    ) -> DataFrame:
        bins = [
            struct(
                lit(side).alias("side"),
                (floor(col(boundary) / (reach + 1)) + bin_offset).alias("stretch"),
            )
            for side, boundary, bin_offset in bin_specs
        ]
        span = struct("kind", "start", "end").alias(span_column)
        return df.select("document", "scope", span, inline(array(*bins)))

    is_secret = col("role") == "secret"
    secret_bin_specs = (
        ("before", "start", -1),
        ("before", "start", 0),
        ("after", "end", 0),
        ("after", "end", 1),
    )
    secrets = explode_bins(parts.filter(is_secret), "secret", *secret_bin_specs)
    partners = explode_bins(
        parts.filter(~is_secret), "partner", ("before", "end", 0), ("after", "start", 0)
    )
    gap = when(col("side") == "before", col("secret.start") - col("partner.end"))
    gap = gap.otherwise(col("partner.start") - col("secret.end"))
    pairs = secrets.join(partners, ["document", "scope", "side", "stretch"]).filter(
        gap.between(0, reach)
    )
    return pairs.select("document", "secret", "partner")


def _document_key() -> Column:
    """Build a join key that distinguishes rows with different texts, even if their ids are equal or null."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def _extract_matches(kind: SecretPattern) -> Column:
    return regexp_extract_all("text", lit(kind.pattern), 0)


def _match_lengths_and_gaps(kind: SecretPattern) -> Column:
    """Return the length of each match in the ``kind.name`` column and the length of the gap before it."""

    def to_match_struct(pair: Column, index: Column) -> Column:
        match = pair[kind.name]
        kind_name = lit(kind.name)
        if kind is _ASSIGN_PATTERN:
            is_short = (
                length(regexp_extract(match, kind.pattern, 2)) < MIN_STRONG_VALUE_LENGTH
            )
            kind_name = when(is_short, SHORT_ASSIGN).otherwise(kind_name)
        return struct(
            lit(kind.name),
            lit(kind.role),
            kind_name,
            index,
            length(pair["gap"]),
            length(match),
        )

    gaps = F.slice(split("text", kind.pattern), 1, size(kind.name)).alias("gap")
    match_structs = transform(arrays_zip(kind.name, gaps), to_match_struct).cast(
        _MATCHES_TYPE
    )
    return when(size(kind.name) > 0, match_structs).otherwise(
        array().cast(_MATCHES_TYPE)
    )
