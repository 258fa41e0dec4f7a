"""Non-retryable errors caused by invalid input."""


class InputError(ValueError):
    """Base class for input errors."""


class SourceError(InputError):
    """A source table, file or column is missing."""


class DefinitionError(InputError):
    """A definition sheet or file is invalid."""


class OutputError(InputError):
    """An output path contains something other than a previous output."""


class IncompleteStoreError(InputError):
    """A store was never built, or its last build did not finish."""


class StaleResultsError(InputError):
    """A study's results are incomplete, or older than its store or sheets."""
