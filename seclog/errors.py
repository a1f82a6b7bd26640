"""Exceptions raised to stop a job from publishing incorrect results."""


class ReconciliationError(RuntimeError):
    """Rows or files were lost or duplicated between two steps of a job."""


class MalformedDocumentError(ValueError):
    """A load in strict mode encountered invalid JSON."""


class DocumentTooLargeError(ValueError):
    """A document exceeds Spark's size limit for a JSON value."""


class ModelError(RuntimeError):
    """A supplied model violated its interface contract, or training did not converge."""


def reconcile_counts(**counts: int) -> None:
    """Raise ``ReconciliationError`` if the named row counts differ."""
    if len(set(counts.values())) > 1:
        details = ", ".join(f"{name}={count}" for name, count in counts.items())
        raise ReconciliationError(f"row counts differ: {details}")
