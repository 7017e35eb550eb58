"""Custom exceptions raised by dialframe."""


class SchemaError(ValueError):
    """A table is missing a column, or a column's type doesn't match the declared schema."""


class TemplateError(ValueError):
    """A blacklist pattern is invalid, or uses syntax that has no equivalent in Spark."""


class DataError(ValueError):
    """A table's rows violate a constraint that a job relies on."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. No changes were applied, so the job is safe to retry."""


class CheckpointMismatchError(RuntimeError):
    """A stream's checkpoint isn't the one its output was written with, so resuming would lose or duplicate rows."""
