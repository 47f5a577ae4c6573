"""Data quality audits, profiling and quality gates."""
