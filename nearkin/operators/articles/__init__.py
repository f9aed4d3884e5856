"""Operators on articles and their SimHash fingerprints."""
