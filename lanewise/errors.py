"""Exceptions raised by jobs for problems the caller can fix."""


class MissingInputError(FileNotFoundError):
    """Raised when a required table, export or model does not exist."""


class InvalidInputError(ValueError):
    """Raised when an input exists but does not meet the job's requirements."""
