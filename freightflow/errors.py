"""Exceptions that callers can handle."""


class FreightflowError(Exception):
    """Base class for errors raised by this library."""


class BadInputError(FreightflowError):
    """A job in strict mode encountered rows that would otherwise be quarantined."""


class NotFoundError(FreightflowError):
    """The requested user, dataset, result, model or analysis does not exist."""


class StorageError(FreightflowError):
    """A path was rejected or a write failed."""
