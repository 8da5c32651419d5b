"""Exceptions that a scheduler or an operator is expected to act on."""


class ForecourtError(Exception):
    """Base class for expected job failures."""


class MissingFileError(ForecourtError):
    """A required file or directory does not exist."""


class RejectedDataError(ForecourtError):
    """Rows violate a table's key or column constraints. The table is unchanged."""


class RefreshError(ForecourtError):
    """At least one mart failed to refresh. The remaining marts were refreshed."""
