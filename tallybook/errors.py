"""Exceptions raised when a job is rejected or fails."""


class TallybookError(Exception):
    """Base class for the errors raised explicitly by this library."""


class PeriodError(TallybookError, ValueError):
    """A billing period is malformed, or is still open when the job requires a closed one."""


class CloseRejectedError(TallybookError):
    """A request to close a month was rejected. ``reason`` names the violated rule."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


class NotFound(TallybookError, LookupError):
    """The requested invoice, event or report does not exist."""


class LocationError(TallybookError):
    """A directory is not valid for the requested operation."""


class WriteConflictError(TallybookError):
    """A concurrent job modified the same table first. Nothing was committed."""


class ConsistencyCheckError(TallybookError):
    """A consistency check found a mismatch between two results."""
