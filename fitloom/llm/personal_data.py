"""Finding direct identifiers in texts by pattern and checksum, with built-in functions only."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    exists,
    forall,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
)


class SpanPattern(NamedTuple):
    """A kind of span: the leftmost, non-overlapping matches of a Java `pattern` that pass a check.

    Texts that lack the `clue` are not searched. Matches with the same `identity` stand for the same entity.
    """

    name: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    identity: Callable[[Column], Column] = lower

    def matches(self, text: Column) -> Column:
        """All matches in a text, valid or not."""
        return when(
            text.contains(self.clue), regexp_extract_all(text, lit(self.pattern), 0)
        ).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """16 to 19 digits that pass Luhn's check, in which every second digit from the right is doubled."""
    digits = split(reverse(_extract_digits(value)), "")
    terms = transform(digits, lambda digit, place: digit.cast("int") * (place % 2 + 1))
    total = aggregate(
        terms,
        lit(0),
        lambda so_far, term: so_far + when(term > 9, term - 9).otherwise(term),
    )
    return when(
        length(_extract_digits(value)).between(16, 19), total % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# Possessive quantifiers and look-behinds change no match. They keep Java's search linear and off the stack.
EMAIL = SpanPattern(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
IP = SpanPattern(
    "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ipv4_address
)
CARD = SpanPattern(
    "card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number, _extract_digits
)
PHONE = SpanPattern(
    "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number, _extract_digits
)
PII_PATTERNS = (EMAIL, IP, CARD, PHONE)


def contains_any_span(text: Column, kinds: Sequence[SpanPattern]) -> Column:
    """Whether a text holds a span of one of the kinds."""
    return array_contains(
        array(*(exists(kind.matches(text), kind.is_valid) for kind in kinds)), True
    )


def find_spans(texts: DataFrame, kinds: Sequence[SpanPattern]) -> DataFrame:
    """The spans in rows of a unique `text_key` and a `text`: their `kind`, `kind_no`, `identity` and place.

    `start` and the exclusive `end` count code points, `byte_start` and `byte_end` UTF-8 bytes. They are running sums
    over a text's matches and the gaps between them, so the work is linear however many matches it has.
    """
    text = col("text")
    value = col("value")
    kind_no = col("kind_no")

    def by_kind(choose: Callable[[SpanPattern], Column]) -> Column:
        return coalesce(
            *(
                when(kind_no == number, choose(kind))
                for number, kind in enumerate(kinds)
            )
        )

    matches = array(*(kind.matches(text) for kind in kinds))
    before = F.slice("gaps", 1, size("values"))
    found = (
        texts.select("*", posexplode(matches).alias("kind_no", "values"))
        .filter("size(values) > 0")
        .withColumn("gaps", by_kind(lambda kind: split(text, kind.pattern)))
        .select(
            "text_key", "kind_no", posexplode(arrays_zip("values", before.alias("gap")))
        )
        .selectExpr(
            "*",
            "col.values AS value",
            "length(col.gap) AS gap",
            "octet_length(col.gap) AS byte_gap",
        )
    )
    so_far = Window.partitionBy("text_key", "kind_no").orderBy("pos")
    placed = found.select(
        "*",
        F.sum(col("gap") + length(value)).over(so_far).alias("end"),
        F.sum(col("byte_gap") + octet_length(value)).over(so_far).alias("byte_end"),
    )
    return placed.filter(by_kind(lambda kind: kind.is_valid(value))).select(
        "text_key",
        "kind_no",
        by_kind(lambda kind: lit(kind.name)).alias("kind"),
        by_kind(lambda kind: kind.identity(value)).alias("identity"),
        (col("end") - length(value)).alias("start"),
        "end",
        (col("byte_end") - octet_length(value)).alias("byte_start"),
        "byte_end",
    )
