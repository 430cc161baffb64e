"""Data quality: non-blocking checks, schema tests that can fail a run, and load audits."""
