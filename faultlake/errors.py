"""Exceptions for data and configuration errors."""


class DataError(RuntimeError):
    """A job failed because of a data problem. It can be rerun once the problem is fixed."""


class SettingsError(ValueError):
    """A job setting is missing or invalid."""
