"""Custom exceptions raised by jobs."""


class InvalidRequestError(ValueError):
    """Raised when a job's arguments fail validation, before any work starts."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class EmptyInputError(ValueError):
    """Raised when an input table or collection is unexpectedly empty."""


class EmptyOutputError(RuntimeError):
    """Raised when a job that is expected to produce rows writes none."""


class RowCountError(RuntimeError):
    """Raised when a write's row counts do not reconcile with its input."""
