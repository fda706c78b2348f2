"""Exceptions for invalid or missing data, as opposed to code or cluster failures."""


class DataError(Exception):
    """Base class for data errors; the CLI logs the message and exits with a non-zero status."""


class MissingInputError(DataError):
    """A source file, source column or stored warehouse is missing."""


class MissingColumnsError(MissingInputError):
    """A source file is missing required columns, so the entire source is rejected."""

    def __init__(self, source: str, columns: list[str], file: str):
        super().__init__(
            f"source {source} has no column {', '.join(columns)} in {file}"
        )


class ConstraintViolationError(DataError):
    """The data violates a constraint, so the stored warehouse was left unchanged."""
