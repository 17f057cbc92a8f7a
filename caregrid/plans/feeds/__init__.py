"""Harmonisation, deduplication and provider record linkage for external directory feeds."""
