"""Generic DataFrame transformations with no marketplace-specific logic."""
