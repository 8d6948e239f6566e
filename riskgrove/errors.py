"""Exceptions for input problems that callers can handle."""

from collections.abc import Iterable


class ScreeningError(Exception):
    """Base class for errors raised by this package."""


class ConfigError(ScreeningError, ValueError):
    """A configuration value is out of range."""


class MissingColumnsError(ScreeningError, ValueError):
    """A file or table is missing required columns."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = tuple(columns)
        super().__init__(
            f"{source} lacks the required columns: {', '.join(self.columns)}"
        )


class LoadError(ScreeningError, RuntimeError):
    """The transactions could not be loaded."""


class NoCustomersError(ScreeningError, ValueError):
    """The training set contains no customers."""

    def __init__(self):
        super().__init__(
            "There are no customers to train on: the input is empty or nobody is active enough."
        )


class ModelError(ScreeningError, ValueError):
    """A model is incomplete, too large, or trained on different features."""
