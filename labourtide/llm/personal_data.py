"""Rule-based PII detection, extended by pattern bootstrapping. No Python code runs on the executors.

Valid rule matches and values labelled as credentials seed the bootstrap (Agichtein and Gravano, 2000). The
*patterns* of a candidate identifier are its context words and its word shape (Collins and Singer, 1999). Patterns
and values form a bipartite graph: a pattern is scored by the values it matches, and a value by its best pattern.
Trusted patterns, such as "write to _" or "like a@a.a", then detect what the rules miss: handles, obfuscated
addresses, or phone numbers directly followed by another number.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourtide.llm.batches import text_or_empty
from labourtide.llm.identifier_rules import (
    RULES,
    IdentifierRule,
    matches_rule_pattern,
    is_credential,
    classify_identifier,
)
from labourtide.llm.identity import join_annotations, document_key
from labourtide.llm.spans import find_matches, let, replace_spans, prefix_scan
from labourtide.llm.storage import Materializer, scratch_tables, store
from labourtide.operators.joins import join_lookup, unique_column_name

DISCOVERED_KIND = "identifier"
CREDENTIAL_KIND = "credential"
PII_KINDS = [*(rule.kind for rule in RULES), DISCOVERED_KIND]

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_WORD_CHARS = r"\p{L}\p{N}_"
_TOKEN = rf"[{_WORD_CHARS}]++(?:[.%+@-]++[{_WORD_CHARS}]++)*+"
# The start of a card number or IP address, which must not be merged with adjacent digit groups.
_WHOLE_NUMBER = r"(?:[0-9]{12}|(?:[0-9]{1,3}+\.){3}[0-9])"
# A candidate identifier: an obfuscated address, digit groups, or a token containing a digit, @ or underscore.
_CANDIDATE = (
    rf"(?<![{_WORD_CHARS}.%+@-])(?:"
    rf"{_TOKEN} ?[\[(]at[\])] ?{_TOKEN}(?: ?[\[(]dot[\])] ?{_TOKEN})*+"
    rf"|[+(]?(?!{_WHOLE_NUMBER})[0-9]++(?:(?! {_WHOLE_NUMBER})[ ().-]{{1,2}}[0-9]++(?![\p{{L}}_@]))++"
    rf"|(?=[\p{{L}}.%+-]*+[0-9_@])[+@]?{_TOKEN})"
)
_CANDIDATE_PREFILTER = r"[0-9_@\[(]"
# The rules match two numbers separated by such a gap as a single number, which then fails validation.
_DIGIT_GAP = r"\A[ ().-]*+\z"
_MIN_VALUE_LENGTH = 5
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that determine when a pattern is trusted.

    A pattern's confidence is the total score of its values of one kind, divided by the sum of its distinct value
    count and ``doubt``, a smoothing term that discounts patterns with only a few seeds. Seeds score 1, and other
    values take the confidence of their best trusted pattern. ``steps`` caps the iterations to limit semantic drift.
    """

    min_confidence: float = 0.7
    doubt: float = 4.0
    steps: int = 3


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start`` and ``end`` of all PII in each document's full ``text``.

    Spans use code point offsets and are sorted by start, then by ``PII_KINDS`` order. Each rule takes its leftmost
    non-overlapping matches and drops the invalid ones. The bootstrap adds spans of kind ``identifier``, unless a
    rule's span contains them. ``seeds`` may list additional known identifiers, such as account numbers, by ``value``
    and ``kind``. A candidate always gets a span if its value is in ``seeds`` or is labelled as a credential in any
    text. Only the remaining values require a trusted pattern.

    Null and empty texts have no spans. Duplicate texts add no evidence, since values count once per pattern.
    Duplicate rows get identical results, and ids may be null. Other columns pass through; ``pii_spans`` is replaced.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        mentions = materialize(_extract_mentions(docs))
        trusted_patterns = (
            _bootstrap_patterns(mentions, seeds, settings, materialize)
            .select("pattern")
            .distinct()
        )
        unmatched = mentions.filter("not is_ruled")
        seed_values = materialize(_get_seed_values(mentions, seeds))
        flagged = join_lookup(unmatched, trusted_patterns, ["pattern"]).unionByName(
            join_lookup(unmatched, seed_values, ["value"])
        )
        span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "end")
        discovered_spans = store(
            flagged.groupBy("key").agg(F.collect_set(span).alias("spans"))
        )

    # Apply the rules before the join, so that texts are not shuffled unless the caller needs them.
    rule_spans_col = unique_column_name("ruled", docs)
    annotated = join_annotations(
        docs.withColumn(rule_spans_col, find_rule_spans(text_or_empty())),
        discovered_spans,
        "pii_spans",
    )
    return annotated.withColumn(
        "pii_spans", _merge_spans(F.col(rule_spans_col), F.col("pii_spans"))
    ).drop(rule_spans_col)


def learn_trusted_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Run the bootstrap and return each trusted ``pattern`` with its ``kind`` and ``confidence``, for review."""
    with scratch_tables(docs.sparkSession) as materialize:
        return store(
            _bootstrap_patterns(
                materialize(_extract_mentions(docs)), seeds, settings, materialize
            )
        )


def redacted_text() -> Column:
    """Return the text with each span from ``find_personal_data`` replaced by a placeholder such as ``[EMAIL]``."""
    return replace_spans(
        F.col("text"),
        F.col("pii_spans"),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )


def find_rule_spans(text: Column) -> Column:
    """Return the spans of all valid rule matches, grouped by kind."""

    def apply_rule(rule: IdentifierRule) -> Column:
        valid_matches = F.filter(
            find_matches(text, rule.pattern),
            lambda match: rule.is_valid(match["value"]),
        )
        spans = F.transform(
            valid_matches,
            lambda match: F.struct(F.lit(rule.kind), match["start"], match["end"]),
        )
        return F.when(text.rlike(rule.sign), spans.cast(_SPANS_TYPE)).otherwise(
            F.array()
        )

    return F.when(text.rlike("[0-9@]"), F.concat(*map(apply_rule, RULES))).otherwise(
        F.array()
    )


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(F.lit(PII_KINDS), span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _merge_spans(rule_spans: Column, discovered_spans: Column) -> Column:
    """Merge and sort both span arrays, dropping discovered spans that are contained in an earlier span."""

    def drop_contained(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span.kind != DISCOVERED_KIND)
                | (span.end > F.zeroifnull(F.get(max_ends, i - 1))),
            )

        return let(prefix_scan(spans["end"], F.greatest), filter_by_max_end)

    merged = let(_sort_spans(F.concat(rule_spans, discovered_spans)), drop_contained)
    return F.when(discovered_spans.isNull(), _sort_spans(rule_spans)).otherwise(merged)


def _find_candidates(text: Column) -> Column:
    """Find candidate identifiers with a short context window. ``lead`` also includes the previous match."""

    def with_context(matches: Column) -> Column:
        def set_context_fields(match: Column, i: Column) -> Column:
            context_chars = F.lit(_CONTEXT_CHARS)
            before = F.right(match["before"], context_chars)
            after = F.left(match["after"], context_chars)
            lead = F.right(
                F.concat_ws("", F.get(matches, i - 1)["value"], before), context_chars
            )
            return (
                match.withField("lead", lead)
                .withField("before", before)
                .withField("after", after)
            )

        return F.transform(matches, set_context_fields)

    return F.when(
        text.rlike(_CANDIDATE_PREFILTER),
        let(find_matches(text, _CANDIDATE), with_context),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per candidate and pattern, with ``key``, ``start``, ``end``, ``value`` and, for seeds, ``kind``.

    ``is_ruled`` flags candidates that the rules already detect. A value that fails rule validation, such as a card
    number with a wrong check digit, gets no shape pattern and is scored on context alone. A candidate without any
    pattern gets one row with a null pattern. ``is_named`` flags credentials, even those formatted like another kind.
    """

    def tokenize(context_col: str) -> Column:
        return F.regexp_extract_all(
            F.lower(context_col), F.lit(rf"[{_WORD_CHARS}]++|\S"), 0
        )

    value, kind = F.col("value"), F.col("kind")
    mentions = docs.select(document_key().alias("key"), "text").select(
        "key", F.inline(_find_candidates(text_or_empty()))
    )
    mentions = mentions.filter(F.length(value) >= _MIN_VALUE_LENGTH).withColumn(
        "kind", classify_identifier(value)
    )
    mentions = mentions.withColumn("is_named", is_credential(value, F.col("lead")))
    mentions = mentions.withColumns(
        {
            "is_ruled": kind.isNotNull()
            & ~F.col("before").rlike(_DIGIT_GAP)
            & ~F.col("after").rlike(_DIGIT_GAP),
            "shape": F.when(
                kind.isNotNull() | ~matches_rule_pattern(value), _word_shape(value)
            ),
            "kind": F.coalesce(kind, F.when(F.col("is_named"), CREDENTIAL_KIND)),
            "before": tokenize("before"),
            "after": tokenize("after"),
        }
    )
    second_prev_token, prev_token = (
        F.try_element_at("before", F.lit(-offset)) for offset in (2, 1)
    )
    placeholder = F.lit(" _")
    next_token = F.get("after", 0)
    patterns = F.array(
        F.when(prev_token.rlike(r"\p{L}"), F.concat(prev_token, placeholder)),
        F.concat(second_prev_token, F.lit(" "), prev_token, placeholder),
        F.concat(prev_token, placeholder, F.lit(" "), next_token),
        F.concat(F.lit("like "), "shape"),
    )
    pattern = F.explode_outer(F.array_compact(patterns))
    return mentions.select(
        "key",
        "start",
        "end",
        "value",
        "kind",
        "is_ruled",
        "is_named",
        pattern.alias("pattern"),
    )


def _word_shape(value: Column) -> Column:
    """Replace each run of uppercase letters with ``A``, each run of other letters with ``a`` and each digit with ``9``."""
    for pattern, replacement in (
        (r"[\p{L}&&\P{Lu}]++", "a"),
        (r"\p{Lu}++", "A"),
        ("[0-9]", "9"),
    ):
        value = F.regexp_replace(value, pattern, replacement)
    return value


def _get_seed_values(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Return each distinct ``value`` that requires no trusted pattern: labelled credentials and the given seeds."""
    seed_values = mentions.filter("is_named").select("value")
    if seeds is not None:
        seed_values = seed_values.union(
            seeds.select(F.col("value").cast("string")).dropna()
        )
    return seed_values.distinct()


def _bootstrap_patterns(
    mentions: DataFrame,
    seeds: DataFrame | None,
    settings: BootstrapConfig,
    materialize: Materializer,
) -> DataFrame:
    """Alternately score patterns from values and values from patterns, and return the trusted patterns."""
    edges = materialize(
        mentions.filter("pattern is not null")
        .select("pattern", "value", "kind")
        .distinct()
    )
    seed_values = edges.filter("kind is not null").select("value", "kind")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value", "kind").dropna())
    scores = seed_values = seed_values.distinct().withColumn("score", F.lit(1.0))
    edges = edges.drop("kind")
    pattern_counts = edges.groupBy("pattern").count()
    confidence = F.round(F.col("support") / (F.col("count") + settings.doubt), 9)
    for _ in range(max(settings.steps, 1)):
        support = (
            join_lookup(edges, scores, ["value"])
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("support"))
        )
        scored_patterns = support.join(pattern_counts, "pattern").select(
            "pattern", "kind", confidence.alias("confidence")
        )
        trusted_patterns = materialize(
            scored_patterns.filter(F.col("confidence") >= settings.min_confidence)
        )
        if trusted_patterns.isEmpty():
            break
        propagated_scores = join_lookup(edges, trusted_patterns, ["pattern"]).select(
            "value", "kind", "confidence"
        )
        scores = (
            seed_values.union(propagated_scores)
            .groupBy("value", "kind")
            .agg(F.max("score").alias("score"))
        )
    return trusted_patterns
