"""Rules that recognise well-formed identifiers, as Spark expressions.

The patterns use possessive quantifiers and lookbehinds that limit where a match may start. These
do not affect the matches, but keep the search linear and avoid stack overflows on very long runs
of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from landloom.llm.columns import let

_SUMS_PER_BLOCK = 256

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
_LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of identifier.

    A match of ``pattern`` is valid if its digit count is within ``digits`` and it passes ``check``.
    ``sign`` is a substring of every match, so texts without it can be skipped.
    """

    kind: str
    pattern: str
    sign: str = ""
    digits: tuple[int, int] | None = None
    check: Callable[[Column], Column] | None = None

    def has_length(self, value: Column) -> Column:
        return (
            length(extract_digits(value)).between(*self.digits)
            if self.digits
            else lit(True)
        )

    def accepts(self, value: Column) -> Column:
        """Return whether a match of the pattern is a valid identifier."""
        passes_check = self.check(value) if self.check else lit(True)
        return when(self.has_length(value), passes_check).otherwise(False)

    def resembles(self, value: Column) -> Column:
        """Return whether an arbitrary string has this rule's format, ignoring ``check``."""
        return value.rlike(rf"\A{self.pattern}\z") & self.has_length(value)


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return when(index % 2 == 1, lit(_LUHN_DOUBLED)[digit]).otherwise(digit)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    return _total(transform(reversed_digits, weight_digit)) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(
        r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|\z)){4}+"
    )


EMAIL = Rule(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    sign="@",
)
IP = Rule(
    "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", check=_has_valid_octets
)
CARD = Rule("card", r"[0-9](?:[\x20-]?[0-9])++", digits=(13, 19), check=_passes_luhn)
PHONE = Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", sign="+", digits=(9, 15))
RULES = (EMAIL, IP, CARD, PHONE)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``.

    Each match has ``start``, ``end``, ``value``, ``before`` and ``after``. Offsets are in code
    points, and ``end`` is exclusive. ``before`` and ``after`` hold the surrounding text, up to the
    adjacent match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return struct(
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            )

        lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(let(lengths, _running_sums), build_match)

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)


def rule_spans(text: Column) -> Column:
    """Return each identifier's ``kind``, ``start`` and ``end``, ordered by rule, then position."""

    def find_spans(rule: Rule) -> Column:
        def to_span(match: Column) -> Column:
            kind = lit(rule.kind).alias("kind")
            return struct(
                kind, match["start"].alias("start"), match["end"].alias("end")
            )

        matches = find_matches(when(text.contains(rule.sign), text), rule.pattern)
        return transform(
            F.filter(matches, lambda match: rule.accepts(match["value"])), to_span
        )

    return concat(*map(find_spans, RULES))


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _running_sums(numbers: Column) -> Column:
    """Compute prefix sums. Appending to an array copies it, so the sums are built in blocks."""

    def accumulate(initial: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, value: array_append(acc, element_at(acc, -1) + value),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            accumulate(lit(0), transform(blocks, _total)), 1, size(blocks)
        )
        sums_by_block = zip_with(offsets, blocks, accumulate)
        return flatten(
            transform(sums_by_block, lambda sums: F.slice(sums, 2, _SUMS_PER_BLOCK))
        )

    block_starts = sequence(lit(1), size(numbers), lit(_SUMS_PER_BLOCK))
    input_blocks = transform(
        block_starts, lambda start: F.slice(numbers, start, _SUMS_PER_BLOCK)
    )
    return let(input_blocks, accumulate_blocks)
