"""Clinical-study data processing on Spark: ingest, select, reshape, validate, export, monitor."""

__version__ = "0.1.0"
