"""Find look-alike account names and reposted articles with PySpark."""

from nearkin.rules import ArticleRules, NameRules

__all__ = ["ArticleRules", "NameRules"]
