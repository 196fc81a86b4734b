"""Source data quality checks to run before relying on a load or report."""
