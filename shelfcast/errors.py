"""Exceptions that jobs report as a readable message instead of a Spark stack trace."""


class ShelfcastError(Exception):
    """Base class for all shelfcast errors."""


class InputError(ShelfcastError):
    """A required input table or column is missing."""


class InsufficientHistoryError(ShelfcastError):
    """There are too few labelled dates to split into training, validation and test periods."""


class InsufficientSamplesError(ShelfcastError):
    """A training or evaluation split is empty or is missing a label class."""


class SparkConfigError(ShelfcastError):
    """The Spark session is missing a required configuration setting."""
