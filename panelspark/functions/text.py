"""Header normalization and strict parsing of strings into numbers and timestamps."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.numeric import finite_or_null

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# Plain decimal or scientific notation. A bare cast would also accept "NaN", "inf" and "7d".
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"{_DECIMAL_PATTERN}(?:[eE][+-]?+[0-9]++)?+"
# The cost of exact decimal arithmetic grows with the exponent, so amounts allow at most two exponent digits.
_AMOUNT_PATTERN = rf"{_DECIMAL_PATTERN}(?:[eE][+-]?+[0-9]{{1,2}}+)?+"
# Common formats for the fast path. They are always in range and can be cast without loss.
_PLAIN_INT_PATTERN = r"[0-9]{1,9}+"
_PLAIN_LONG_PATTERN = r"[0-9]{1,18}+"
_PLAIN_AMOUNT_PATTERN = r"-?+[0-9]{1,16}+(?:\.[0-9]{1,2}+)?+"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6}+)?+)?+)?+"


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(rf"\A{_WHITESPACE_PATTERN}*+\z")


def is_integer(text: Column) -> Column:
    """Return whether the trimmed text consists of digits with an optional sign."""
    return text.rlike(
        rf"\A{_WHITESPACE_PATTERN}*+[+-]?+[0-9]++{_WHITESPACE_PATTERN}*+\z"
    )


def normalize_header(header: Column) -> Column:
    """Trim a header and replace inner spaces with underscores, preserving case and accents."""
    return F.translate(trim_blanks(header), " ", "_")


def normalize_category(category: Column) -> Column:
    """Lowercase a category and trim its surrounding spaces, preserving accents."""
    return F.lower(F.trim(category))


def _if_spelled_as(pattern: str, text: Column) -> Column:
    """Return the trimmed text if it matches ``pattern``, else null. This avoids the exception cost of a failed cast."""
    return F.get(
        F.regexp_extract_all(
            text,
            F.lit(rf"\A{_WHITESPACE_PATTERN}*+({pattern}){_WHITESPACE_PATTERN}*+\z"),
        ),
        0,
    )


def _cast_with_fallback(
    pattern: str, kind: str, text: Column, fallback: Callable[[Column], Column]
) -> Column:
    """Cast text that fully matches ``pattern`` directly, and parse everything else with the slower ``fallback``.

    The fallback runs as a lambda to keep it out of codegen, because the JVM does not JIT-compile long methods.
    """
    use_fast_path = text.isNull() | text.rlike(rf"\A{pattern}\z")
    return F.when(use_fast_path, text.try_cast(kind)).otherwise(
        F.transform(F.array(text), fallback)[0]
    )


def parse_number(text: Column) -> Column:
    """Parse the trimmed text as a finite double, or return null if it is invalid."""
    return finite_or_null(_if_spelled_as(_NUMBER_PATTERN, text).cast("double"))


def parse_id(text: Column) -> Column:
    """Parse the trimmed text as a long, or return null if it is invalid. Unlike a double, a long keeps every digit."""

    def parse_fallback(raw: Column) -> Column:
        return _if_spelled_as("[+-]?+[0-9]++", raw).try_cast("long")

    return _cast_with_fallback(_PLAIN_LONG_PATTERN, "long", text, parse_fallback)


def parse_money(text: Column) -> Column:
    """The ``decimal(18,2)`` that the trimmed text spells; null if it is none, or would have to be rounded."""

    def parse_fallback(raw: Column) -> Column:
        exact = _if_spelled_as(_AMOUNT_PATTERN, raw).try_cast("decimal(38,20)")
        rounded = exact.try_cast("decimal(18,2)")
        return F.when(exact == rounded, rounded)

    return _cast_with_fallback(
        _PLAIN_AMOUNT_PATTERN, "decimal(18,2)", text, parse_fallback
    )


def parse_time(text: Column) -> Column:
    """Parse trimmed text such as ``2024-03-01`` or ``2024-03-01 08:30:15.5`` as a ``timestamp_ntz``."""

    def parse_fallback(raw: Column) -> Column:
        return _if_spelled_as(_TIMESTAMP_PATTERN, raw).try_cast("timestamp_ntz")

    return _cast_with_fallback(
        _TIMESTAMP_PATTERN, "timestamp_ntz", text, parse_fallback
    )


def parse_whole_number(text: Column) -> Column:
    """Parse the text as an int, or return null if it is invalid: ``2011.0`` gives 2011 and ``2011.5`` gives null."""

    def parse_fallback(raw: Column) -> Column:
        number = parse_number(raw)
        return F.when(number % 1 == 0, number.try_cast("int"))

    return _cast_with_fallback(_PLAIN_INT_PATTERN, "int", text, parse_fallback)


def parse_numbers_at(cells: Column, positions: Column) -> Column:
    """Apply ``parse_number`` to the cells at the 1-based ``positions``. Null or out-of-range positions give null."""
    return F.transform(
        positions, lambda position: parse_number(F.try_element_at(cells, position))
    )


def first_true_position(matches: Column) -> Column:
    """Return the 1-based position of the first true element of a boolean array, or null if there is none."""
    return F.array_min(F.transform(matches, lambda match, i: F.when(match, i + 1)))


def find_header(headers: Column, header: Column | str) -> Column:
    """Return the 1-based position of the first header equal to ``header``, or null."""
    return first_true_position(
        F.transform(headers, lambda candidate: candidate == header)
    )


def find_header_ignore_case(
    headers: Column, lower_case_names: tuple[str, ...]
) -> Column:
    """Return the 1-based position of the first header that matches any of the names case-insensitively, or null."""
    return first_true_position(
        F.transform(
            headers, lambda candidate: F.lower(candidate).isin(*lower_case_names)
        )
    )


def find_preferred_header(headers: Column, names: Sequence[str]) -> Column:
    """Return the 1-based position of the first matching header, trying ``names`` in priority order, or null."""
    positions = F.transform(
        F.lit(list(names)).cast("array<string>"),
        lambda name: F.array_position(headers, name),
    )
    return F.get(F.array_remove(positions, 0), 0).cast("int")
