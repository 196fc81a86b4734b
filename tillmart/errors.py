"""Errors that jobs raise instead of loading incorrect or partial data."""


class SchemaError(ValueError):
    """A source is missing a required column, or rows don't match the target table's schema."""


class ConfigurationError(ValueError):
    """A setting is missing or unsupported on this cluster."""


class ConcurrentWriteError(RuntimeError):
    """A concurrent writer modified the table first. Nothing was committed; rerun the job."""
