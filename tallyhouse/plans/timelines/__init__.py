"""Timeline queries: the next or last event, daily running counts, and synthetic data generation."""
