"""Exceptions and warnings that keep jobs from silently returning unreliable results."""


class DataError(ValueError):
    """The input violates a constraint that the job depends on."""


class FitError(DataError):
    """The requested model cannot be estimated from the data."""


class ConcurrentWriteError(RuntimeError):
    """A concurrent writer has published to the same folder."""


class StaleTableWarning(UserWarning):
    """The table being read is stale: its upstream data has changed since it was built."""
