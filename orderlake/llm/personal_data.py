"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) with Spark SQL."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import evaluate_once


class PiiType(NamedTuple):
    """A type of PII. Matches that fail ``is_valid`` are discarded and not rescanned."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    # Converts a match to canonical form, so variants of the same entity compare equal.
    normalise: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card_number(match: Column) -> Column:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""

    def luhn_value(digit: Column, pos: Column) -> Column:
        value = digit.cast("int") * (pos % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    digits = F.reverse(F.regexp_extract_all(match, F.lit("[0-9]"), 0))
    checksum = F.aggregate(
        F.transform(digits, luhn_value), F.lit(0), lambda acc, x: acc + x
    )
    return F.size(digits).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching time
# linear and stack depth constant on long runs of letters or digits.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    PiiType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address, F.lower
    ),
    PiiType("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits),
    PiiType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _extract_digits),
)


def find_mentions(
    texts: DataFrame, context_chars: int, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Return one row per valid PII match in a DataFrame of ``document`` and ``text``.

    Each row has the PII type (``kind``), its index in ``pii_types`` (``rank``), the span in code
    points, the ``entity`` and its ``context``: the whole words within ``context_chars`` on either
    side, up to the adjacent valid match of the same type. Matches are leftmost and non-overlapping
    within a type; matches of different types may overlap.
    """
    splits = F.array(
        *(_split_on_valid_matches(F.col("text"), pii_type) for pii_type in pii_types)
    )
    splits_by_type = texts.select(
        "document", F.posexplode(splits).alias("rank", "pieces")
    )
    segments = splits_by_type.select("document", "rank", F.inline("pieces"))
    # Take one extra character and drop any word it belongs to, so the context has no partial words.
    window_size = F.lit(context_chars + 1)
    before = F.regexp_replace(
        F.right(F.concat(F.lit(" "), "before"), window_size), r"^\S*", ""
    )
    after = F.regexp_replace(
        F.left(F.concat("after", F.lit(" ")), window_size), r"\S*\z", ""
    )
    segments = segments.withColumn("context", F.concat(before, F.lit(" "), after))

    def dispatch_by_type(build_expr: Callable[[PiiType], Column]) -> Column:
        cases = (
            F.when(F.col("rank") == rank, build_expr(pii_type))
            for rank, pii_type in enumerate(pii_types)
        )
        return F.coalesce(*cases)

    entities = segments.withColumn(
        "entity", dispatch_by_type(lambda pii_type: pii_type.normalise(F.col("match")))
    )
    return (
        with_spans(entities, ["document", "rank"], ["entity", "context"])
        .filter(F.isnotnull("entity"))
        .withColumn("kind", dispatch_by_type(lambda pii_type: F.lit(pii_type.name)))
    )


def _split_on_valid_matches(text: Column, pii_type: PiiType) -> Column:
    """Split like :func:`split_on_matches`, but leave invalid matches in the surrounding text."""

    def merge_invalid_segments(segments: Column, valid: Column) -> Column:
        def concat_between(left: Column, right: Column, *fields: str) -> Column:
            invalid = F.slice(segments, left + 2, right - left - 1)
            texts = F.transform(
                invalid, lambda segment: F.concat(*(segment[field] for field in fields))
            )
            return F.array_join(texts, "")

        def extend_context(segment: Column, index: Column) -> Column:
            prev_index = F.coalesce(F.get(valid, index - 1)["number"], F.lit(-1))
            next_index = F.coalesce(F.get(valid, index + 1)["number"], F.size(segments))
            prefix = concat_between(prev_index, segment["number"], "before", "match")
            suffix = concat_between(segment["number"], next_index, "match", "after")
            return F.struct(
                index.alias("number"),
                F.concat(prefix, segment["before"]).alias("before"),
                segment["match"].alias("match"),
                F.concat(segment["after"], suffix).alias("after"),
            )

        return F.transform(valid, extend_context)

    def keep_valid_segments(segments: Column) -> Column:
        valid_segments = F.filter(
            segments, lambda segment: pii_type.is_valid(segment["match"])
        )
        return evaluate_once(
            valid_segments, lambda valid: merge_invalid_segments(segments, valid)
        )

    return evaluate_once(split_on_matches(text, pii_type.pattern), keep_valid_segments)


def split_on_matches(text: Column, pattern: str) -> Column:
    """Return each ``match`` with its ``number`` and the unmatched text ``before`` and ``after`` it."""

    def build_segments(gaps: Column, matches: Column) -> Column:
        return F.transform(
            matches,
            lambda match, index: F.struct(
                index.alias("number"),
                gaps[index].alias("before"),
                match.alias("match"),
                gaps[index + 1].alias("after"),
            ),
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            evaluate_once(
                F.split(text, pattern), lambda gaps: build_segments(gaps, matches)
            ),
        ),
    )


def with_spans(
    segments: DataFrame, text_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``start`` and ``end`` code point offsets to the exploded output of :func:`split_on_matches`.

    ``text_keys`` identify the source text. Spans from duplicate rows are deduplicated, with the row
    count in ``n_rows``.
    """
    lengths = F.length("before").alias("gap"), F.length("match").alias("length")
    cumulative_window = Window.partitionBy(*text_keys).orderBy("number")
    return (
        segments.groupBy(*text_keys, "number", *lengths, *columns)
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .select(*text_keys, "start", "end", "n_rows", *columns)
    )
