"""Detect personal data (PII) using rules and context patterns bootstrapped from the corpus.

Every candidate identifier is an *instance*, and the words around a mention of it form its
*patterns*. Instances accepted by the rules are the seeds. Patterns are scored by the instances they
occur with, high-confidence patterns promote their unlabelled instances, and those count as evidence
in the next iteration. For example, "call me on", learned from international numbers, finds a local
number that no rule matches. Everything runs as built-in Spark expressions.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    product,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.staging import staged
from landloom.llm.columns import let
from landloom.llm.identifiers import (
    EMAIL,
    RULES,
    extract_digits,
    find_matches,
    rule_spans,
)
from landloom.schema import require_columns

# The kind of an instance that matches a rule's format but fails validation, e.g. a bad check digit.
_LOOKALIKE = "lookalike"

_SPACED_NUMBER_PATTERN = r"\+?\(?[0-9][\x20().0-9-]*[0-9](?![A-Za-z0-9@])"
_CODE_PATTERN = r"[A-Za-z._%/-]*+[0-9@][A-Za-z0-9._%+/@-]*(?<=[A-Za-z0-9])"
_MENTION_PATTERN = rf"(?<![A-Za-z0-9._%+/@-])(?:{EMAIL.pattern}|{_SPACED_NUMBER_PATTERN}|{_CODE_PATTERN})"
_MIN_DIGITS = 4
_MIN_CHARS = 6

# The number of tokens before and after a mention in each of its context patterns.
_CONTEXT_WINDOWS = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
_TOKEN_PATTERN = r"[\p{L}\p{N}]++|\S"

_LEARNED_SPANS_TYPE = (
    "array<struct<start: int, end: int, kind: string, confidence: double>>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Scoring and stopping parameters for pattern bootstrapping.

    A pattern's confidence is the evidence for its best kind divided by the sum of: the evidence
    for all kinds and lookalikes, ``unknown_weight`` per unlabelled instance, and ``prior``.
    Evidence is the summed confidence of distinct instances, so duplicate documents add nothing.

    Iteration stops when no more instances are promoted or ``max_iterations`` is reached.
    """

    min_confidence: float = 0.75
    prior: float = 2.0
    unknown_weight: float = 0.25
    max_iterations: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.min_confidence < 1 or self.prior <= 0:
            raise ValueError(
                "min_confidence must lie between 0 and 1, and prior above 0"
            )


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, its ``rule_spans`` and any additional ``learned_spans``.

    A span has a ``kind``, ``start`` and ``end``, in code points with the end exclusive; a learned
    span also has a ``confidence``. ``seeds`` (``kind``, ``value``) supplies extra known identifiers,
    which may be of new kinds. An instance needs at least six characters, including an ``@`` or four
    digits, so ordinary words are never flagged. Lookalikes count against a pattern and are never
    promoted.

    Null and empty texts have no spans, and long texts are scanned in full. Rows with null or
    duplicate ids each get their own result. Ties between kinds go to the name that sorts last.
    Seeds containing a null are ignored, as are other columns. Empty input returns no rows.
    """
    require_columns(documents, ["doc_id", "text"], "the documents")
    text = col("text")
    # Every identifier contains a digit or an at sign, so a cheap prefilter skips most texts.
    prefiltered = documents.select(
        "doc_id", when(text.rlike("[0-9@]"), text).alias("text")
    )
    scanned = staged(
        prefiltered.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            rule_spans(text).alias("rule_spans"),
            _extract_mentions(text).alias("mentions"),
        )
    )
    mentions = scanned.select("row", inline("mentions"))
    known_instances = _bootstrap_instances(
        mentions, _build_seed_instances(mentions, seeds), settings
    )
    unmatched_mentions = mentions.filter("rule_kind IS NULL")
    span = struct("start", "end", "kind", "confidence")
    learned_spans = (
        known_instances.join_onto(unmatched_mentions, ["instance"])
        .groupBy("row")
        .agg(array_sort(collect_list(span)).alias("learned_spans"))
    )
    return join_dimension(
        scanned.drop("mentions"), learned_spans, ["row"], "left"
    ).select(
        "doc_id",
        "rule_spans",
        coalesce("learned_spans", array().cast(_LEARNED_SPANS_TYPE)).alias(
            "learned_spans"
        ),
    )


def _instance_key(value: Column) -> Column:
    return xxhash64(lower(value))


def _extract_mentions(text: Column) -> Column:
    def is_instance(match: Column) -> Column:
        value = match["value"]
        has_at_or_digits = value.contains("@") | (
            length(extract_digits(value)) >= _MIN_DIGITS
        )
        return (length(value) >= _MIN_CHARS) & has_at_or_digits

    def build_mention(match: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            _instance_key(match["value"]).alias("instance"),
            _rule_kind(match["value"]).alias("rule_kind"),
            _hash_context_patterns(match["before"], match["after"]).alias("patterns"),
        )

    return transform(
        F.filter(find_matches(text, _MENTION_PATTERN), is_instance), build_mention
    )


def _rule_kind(value: Column) -> Column:
    """Classify ``value`` by the first rule whose format it matches, or return null."""
    kinds = (
        when(rule.accepts(value), rule.kind).otherwise(_LOOKALIKE) for rule in RULES
    )
    return coalesce(
        *(when(rule.resembles(value), kind) for rule, kind in zip(RULES, kinds))
    )


def _hash_context_patterns(before: Column, after: Column) -> Column:
    """Hash the token windows around a mention, skipping those that contain no letters."""

    def extract_prefix(context: Column) -> Column:
        max_tokens = max(map(max, _CONTEXT_WINDOWS))
        return regexp_extract(
            context, rf"\A(?:\s*+(?:{_TOKEN_PATTERN})){{0,{max_tokens}}}", 0
        )

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(_TOKEN_PATTERN), 0)

    def hash_windows(contexts: Column) -> Column:
        hashes = []
        for left, right in _CONTEXT_WINDOWS:
            tokens = concat(
                F.slice(contexts[0], 1, left), F.slice(contexts[1], 1, right)
            )
            phrase = array_join(tokens, " ")
            is_pattern = (size(tokens) == left + right) & phrase.rlike(r"\p{L}")
            hashes.append(when(is_pattern, xxhash64(lit(left), phrase)))
        return array_compact(array(*hashes))

    left_context = reverse(extract_prefix(reverse(before)))
    return let(
        array(reverse(tokenize(left_context)), tokenize(extract_prefix(after))),
        hash_windows,
    )


def _build_seed_instances(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    sources = [mentions.select("instance", col("rule_kind").alias("kind"))]
    if seeds is not None:
        require_columns(seeds, ["kind", "value"], "the seeds")
        valid_seeds = seeds.filter("value IS NOT NULL")
        sources.append(
            valid_seeds.select(_instance_key(col("value")).alias("instance"), "kind")
        )
    labelled = reduce(DataFrame.unionByName, sources).filter("kind IS NOT NULL")
    instances = labelled.groupBy("instance").agg(F.max("kind").alias("kind"))
    return instances.withColumn("confidence", lit(1.0))


def _bootstrap_instances(
    mentions: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> Dimension:
    """Return the seeds and all promoted instances, each with its ``kind`` and ``confidence``."""
    edges = staged(
        mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    )
    known_instances = Dimension.of_stored(staged(seeds))
    for _ in islice(count(), settings.max_iterations):
        labelled = known_instances.join_onto(edges, ["instance"], "left")
        confident_patterns = staged(_select_confident_patterns(labelled, settings))
        if confident_patterns.isEmpty():
            break
        unlabelled = labelled.filter("kind IS NULL").select("pattern", "instance")
        votes = Dimension.of_stored(confident_patterns).join_onto(
            unlabelled, ["pattern"]
        )
        noisy_or = 1 - product(1 - col("confidence"))
        promoted = (
            votes.groupBy("instance", "kind")
            .agg(F.round(noisy_or, 6).alias("confidence"))
            .groupBy("instance")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select("instance", "best.*")
        )
        known_instances = Dimension.of_stored(
            staged(known_instances.rows.unionByName(promoted))
        )
    return known_instances


def _select_confident_patterns(
    labelled: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet ``min_confidence`` and still have an unlabelled instance."""
    kind, evidence = col("kind"), col("evidence")
    weight = coalesce("confidence", lit(settings.unknown_weight))
    patterns = (
        labelled.groupBy("pattern", "kind")
        .agg(F.round(F.sum(weight), 6).alias("evidence"))
        .groupBy("pattern")
        .agg(
            F.max(when(kind != _LOOKALIKE, struct(evidence, kind))).alias("best"),
            F.sum(evidence).alias("total"),
            bool_or(kind.isNull()).alias("has_unknown"),
        )
    )
    confidence = F.round(col("best.evidence") / (col("total") + settings.prior), 6)
    return patterns.filter(
        col("has_unknown") & (confidence >= settings.min_confidence)
    ).select("pattern", "best.kind", confidence.alias("confidence"))
