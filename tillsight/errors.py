"""Exceptions raised for expected job failures."""


class MissingInputError(FileNotFoundError):
    """Raised when a required table, model or file is missing, empty or partially written."""


class DataQualityError(ValueError):
    """Raised when data violates a constraint that downstream steps depend on."""
