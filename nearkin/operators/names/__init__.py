"""Operators on accounts and their nicknames."""
