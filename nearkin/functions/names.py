"""Column expressions that filter, normalize and compare nicknames.

``nickname`` arguments must already be trimmed, and ``name`` arguments must already be normalized.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, lower, replace, substring

from nearkin.functions.text import character_bitmap, is_alphanumeric, is_digits
from nearkin.rules import NAME_RULES, NameRules


def is_too_short(nickname: Column, rules: NameRules = NAME_RULES) -> Column:
    """Check whether the nickname is too short to compare meaningfully. Inner spaces count toward its length."""
    return length(nickname) < rules.min_length


def has_stop_prefix(nickname: Column, rules: NameRules = NAME_RULES) -> Column:
    """Check whether the nickname starts with a default name from ``rules.stop_prefixes``."""
    return reduce(
        or_, (nickname.startswith(prefix) for prefix in rules.stop_prefixes), lit(False)
    )


def is_numeric(nickname: Column, rules: NameRules = NAME_RULES) -> Column:
    """Check whether the nickname is all digits or a numeric email address."""
    return is_digits(
        reduce(
            lambda acc, suffix: replace(acc, lit(suffix)), rules.mail_endings, nickname
        )
    )


def is_usable(nickname: Column, rules: NameRules = NAME_RULES) -> Column:
    """Check whether the nickname passes the length, stop-prefix and numeric filters."""
    return ~(
        is_too_short(nickname, rules)
        | has_stop_prefix(nickname, rules)
        | is_numeric(nickname, rules)
    )


def normalize_nickname(nickname: Column) -> Column:
    """Normalize a nickname for comparison by removing spaces (U+0020) and lowercasing it."""
    return lower(replace(nickname, lit(" ")))


def block_key(nickname: Column, prefix_len: Column | int) -> Column:
    """Return the lowercased prefix used as the blocking key. It is taken before space removal and may contain spaces."""
    return lower(substring(nickname, 1, prefix_len))


def build_name_features(
    name: Column, rules: NameRules = NAME_RULES
) -> dict[str, Column]:
    """Build the per-name features used by the cheap pair prefilters, to be computed before any join."""
    return {
        "length": length(name),
        "digits": is_digits(name),
        "short": (length(name) <= rules.short_length) & is_alphanumeric(name),
        "characters": character_bitmap(name),
    }


def build_pair_prefilters(rules: NameRules = NAME_RULES) -> dict[str, Column]:
    """Build the ordered conditions that reject a pair based on its features, without comparing the names."""
    return {
        "length_gap": F.abs(col("length_1") - col("length_2")) > rules.max_distance,
        "both_digits": col("digits_1") & col("digits_2"),
        "both_short": col("short_1") & col("short_2"),
    }


def passes_character_filter(rules: NameRules = NAME_RULES) -> Column:
    """Check that the edit distance lower bound from the character bitmaps is at most ``rules.max_distance``."""
    distance_lower_bound = "greatest(bit_count(characters_1 & ~characters_2), bit_count(characters_2 & ~characters_1))"
    return expr(distance_lower_bound) <= rules.max_distance


def is_candidate_pair(rules: NameRules = NAME_RULES) -> Column:
    """Check whether a pair passes all prefilters and needs an edit distance comparison."""
    return passes_character_filter(rules) & ~reduce(
        or_, build_pair_prefilters(rules).values()
    )
