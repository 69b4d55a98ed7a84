"""Exceptions raised by tablewright."""


class TablewrightError(Exception):
    """Base class for all tablewright errors."""


class ColumnError(TablewrightError, ValueError):
    """A column name is unknown, or would be ambiguous to Spark."""


class LabelError(TablewrightError, LookupError):
    """A requested row label was not found."""


class PredicateError(TablewrightError, ValueError):
    """A predicate string is malformed or incompatible with the table's schema."""


class BadFileError(TablewrightError, ValueError):
    """A file cannot be read, and the caller did not ask to quarantine bad files."""


class MissingInputError(TablewrightError, FileNotFoundError):
    """A job input, or an output being read back, does not exist."""


class CheckpointError(TablewrightError, RuntimeError):
    """A stream's checkpoint was lost or replaced, so its batches no longer match its table."""


class SharedDirError(TablewrightError, RuntimeError):
    """The session runs on a cluster but has no shared directory configured."""
