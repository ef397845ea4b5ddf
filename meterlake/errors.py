"""Custom exceptions raised by meterlake jobs."""


class MeterlakeError(Exception):
    """Base class for all meterlake errors."""


class ControlTotalError(MeterlakeError):
    """Raised when stored rows do not reconcile with the input or violate a table constraint."""


class SchemaChangeError(MeterlakeError):
    """Raised when a write would make an unrequested change to a table's schema."""
