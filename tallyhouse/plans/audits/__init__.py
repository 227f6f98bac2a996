"""Data quality audits that find raw feed records that would violate the curated tables' constraints."""
