"""Single-character checksums of strings and groups, for detecting modified or incomplete copies of a table."""
