"""Generic distributed DataFrame transformations with no provider-specific logic."""
