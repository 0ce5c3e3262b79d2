"""Exceptions raised when a job rejects its input."""


class TabsmithError(ValueError):
    """Base class for all Tabsmith errors."""


class InvalidRequestError(TabsmithError):
    """An argument is missing, unknown or out of range."""


class InvalidTargetError(TabsmithError):
    """The target column is absent, has missing values or is incompatible with the task."""


class UnknownClassesError(TabsmithError):
    """Labelled scoring data contains a class not seen during training."""


class UnreadableInputError(TabsmithError):
    """A file cannot be split into columns with any supported delimiter."""


class SchemaMismatchError(TabsmithError):
    """The input's column names, order or types do not match the training schema."""


class ArtifactNotFoundError(TabsmithError):
    """A directory contains no saved state, table or model."""


class TooLarge(TabsmithError):
    """Data that must fit in a single process exceeds its size limit."""
