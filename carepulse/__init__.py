"""Care-facility staffing analytics on Spark: ingest, clean, roll up and report nurse staffing."""
