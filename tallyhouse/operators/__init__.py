"""Domain-agnostic table operators. All are designed for skewed data, where one key may account for most rows."""
