"""Column expressions: exact arithmetic, text, identifiers, JSON, distances, comparisons and checksums."""
