"""Batch jobs, one package per subject area. Each job takes a SparkSession and a source, and returns a DataFrame."""
