"""Column expressions for text. Lengths and positions are measured in Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_position,
    btrim,
    call_function,
    java_method,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    zip_with,
)

# U+0000 to U+0020: C0 control characters and the space. Other Unicode whitespace is not trimmed.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))
LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def trim_blanks(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit(TRIM_CHARS))


def is_missing(text: Column) -> Column:
    """Check whether the text is null or empty."""
    return text.isNull() | (text == "")


def has_line_break(text: Column) -> Column:
    """Check whether the text contains a carriage return or a line feed."""
    return text.contains("\n") | text.contains("\r")


def is_digits(text: Column) -> Column:
    """Check whether the text is non-empty and contains only decimal digits, in any script."""
    return text.rlike(r"\A\p{Nd}+\z")


def is_alphanumeric(text: Column) -> Column:
    """Check whether the text is one or more letters or decimal digits. Chinese characters count as letters."""
    return text.rlike(rf"\A[{LETTER_OR_DIGIT}]+\z")


def distinct_words(text: Column | str) -> Column:
    """Extract the distinct words (maximal runs of letters and digits) from the lowercased text."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(f"[{LETTER_OR_DIGIT}]+"), 0)
    )


def skeleton(text: Column | str) -> Column:
    """Normalize the text to NFKC, lowercase it and keep only letters and digits.

    Full-width and circled characters map to their plain forms; marks, emoji and invisible spaces are removed.
    Spark has no built-in Unicode normalization function, so this calls its bundled ICU library.
    """
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True)
    )
    return regexp_replace(lower(normalized), f"[^{LETTER_OR_DIGIT}]+", "")


def character_bitmap(text: Column | str) -> Column:
    """Hash each character to one bit of a 64-bit bitmap. An edit sets at most one bit and clears at most one."""
    return aggregate(
        split(text, ""),
        lit(0).cast("bigint"),
        lambda acc, char: acc.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(char))
        ),
    )


def common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the longest common prefix of two strings, in code points."""
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = array_position(array_append(char_matches, False), False)
    return least(first_mismatch - 1, length(left)).cast("int")
