"""A Spark retail data mart with a returns fact table and reports on returns, point-of-sale data and phone calls."""

__version__ = "0.1.0"
