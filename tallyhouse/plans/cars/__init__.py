"""Car sales pipeline: CSV ingestion, a staging table, five normalized tables, reports and a price model."""
