"""Exceptions that fail a job. Row-level errors are reported as outcomes in the result instead."""


class SettingsError(ValueError):
    """Raised when an invalid setting would prevent every file from being processed correctly."""
