"""Extraction, loading, maintenance and auditing of the returns fact table."""
