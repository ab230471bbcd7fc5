"""Exceptions that fail a job with an actionable error message."""


class MissingColumnsError(ValueError):
    """A table is missing required columns."""


class InsufficientDataError(ValueError):
    """The data cannot support the request, such as a split of a class that has a single member."""


class ModelNotFoundError(LookupError):
    """No saved model has the requested name."""


class ConsistencyError(RuntimeError):
    """A job's output failed a consistency check."""
