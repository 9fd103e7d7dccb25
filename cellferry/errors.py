"""Load exceptions and warnings. Each error has a short ``status`` code used for reporting."""


class LoadError(Exception):
    """Base class for all errors raised by this library."""

    status = "failed"


class InvalidArgumentError(LoadError, ValueError):
    """A table name, data date or option is missing or malformed."""

    status = "bad_arguments"


class InvalidSettingsError(LoadError, ValueError):
    """A table's settings are inconsistent."""

    status = "bad_settings"


class UnknownTableError(LoadError):
    """The table has no load settings or does not exist in the target."""

    status = "unknown_table"


class UnknownFamilyError(LoadError):
    """The target table lacks the column family that a load writes to."""

    status = "unknown_family"


class MissingInputError(LoadError):
    """No input exists at the expected location."""

    status = "missing_input"


class InvalidLinesError(LoadError):
    """Nothing was loaded because the latest line for a key has an empty key or too few fields."""

    status = "bad_line"


class BatchFailedWarning(RuntimeWarning):
    """A job continued after a batch failed, so the returned table does not include that batch."""


class CommitConflictError(LoadError):
    """A concurrent writer changed the target in a way that invalidates this commit."""

    status = "conflict"


class OutputValidationError(LoadError):
    """A job's written output failed validation."""

    status = "check_failed"


class TooManyRowsError(LoadError):
    """A DataFrame expected to be small, such as a settings table, exceeds its row limit."""

    status = "too_many_rows"
