"""User-facing exceptions raised by jobs."""


class ShelftraceError(Exception):
    """Base class for exceptions raised explicitly by this package."""


class MissingInputError(ShelftraceError):
    """A required store, folder or file does not exist."""


class WriteConflictError(ShelftraceError):
    """Another writer has already published to the target path."""


class DataCheckError(ShelftraceError):
    """A result failed a data quality check and was not written."""
