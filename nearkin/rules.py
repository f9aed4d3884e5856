"""Matching rules for similar nicknames and near-duplicate articles."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

# Default names assigned by the platform; they do not identify an account's owner.
STOP_PREFIXES = ("新注册公众号", "微信公众号")
# Suffixes of email addresses that use an account number as the local part.
MAIL_ENDINGS = ("@qq.com", "@mail.example")


@dataclass(frozen=True)
class NameRules:
    """Nickname matching settings. Lengths and edit distances are measured in Unicode code points.

    Attributes:
        min_length: Minimum nickname length. Shorter nicknames are dropped.
        stop_prefixes: Nicknames that start with one of these are dropped.
        mail_endings: Nicknames that are all digits after removing these email suffixes are dropped.
        prefix_len: Length of the nickname prefix used as the blocking key.
        block_cap: Blocks with at least this many members are reported as oversized instead of compared.
        max_distance: Maximum edit distance between two matching names.
        short_length: Two alphanumeric names of at most this length never match, because
            a couple of edits turn any such name into an unrelated one.
    """

    min_length: int = 4
    stop_prefixes: tuple[str, ...] = STOP_PREFIXES
    mail_endings: tuple[str, ...] = MAIL_ENDINGS
    prefix_len: int = 3
    block_cap: int = 400
    max_distance: int = 2
    short_length: int = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.prefix_len < 1:
            raise ValueError("min_length and prefix_len must be at least 1")
        if self.block_cap < 2:
            raise ValueError("block_cap must be at least 2")
        if self.max_distance < 0:
            raise ValueError("max_distance must not be negative")


@dataclass(frozen=True)
class ArticleRules:
    """Article matching settings.

    Attributes:
        lookback_days: Maximum number of days between two matching articles.
        max_distance: Maximum Hamming distance between their 64-bit SimHashes.
        bands: Number of LSH bands per hash. Matching hashes must be equal in at least one band.
            This is guaranteed with more bands than ``max_distance``; otherwise, pairs that
            differ in every band do not match.
    """

    lookback_days: int = 6
    max_distance: int = 4
    bands: int = 4

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        if not 0 <= self.max_distance < 64:
            raise ValueError("max_distance must be from 0 to 63")
        if not 3 <= self.bands <= 64:
            raise ValueError(
                "bands must be from 3 to 64, so that a band's value fits an int"
            )

    def with_full_recall(self) -> ArticleRules:
        """Return a copy with enough bands to find every pair within ``max_distance``."""
        return replace(self, bands=max(self.bands, self.max_distance + 1))

    def with_lookback(self, days: int) -> ArticleRules:
        """Return a copy with the given lookback window; 0 allows only same-day matches."""
        return replace(self, lookback_days=days)


def validate_and_serialize_rules(
    rules: NameRules | ArticleRules, stored_json: str | None
) -> str:
    """Serialize the rules as JSON to store with a job's output, raising if they conflict with ``stored_json``."""
    rules_json = json.dumps(asdict(rules), sort_keys=True)
    if stored_json not in (None, rules_json):
        raise ValueError(
            f"the output was made with other rules, {stored_json}; use those or a new folder"
        )
    return rules_json


NAME_RULES = NameRules()
ARTICLE_RULES = ArticleRules()
