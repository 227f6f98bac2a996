"""Data I/O: table specs, input feeds, strict CSV, atomic publishing and the Spark catalog."""
