"""User-actionable errors, which the CLI prints without a traceback."""


class PricingError(Exception):
    """Base class for all errors explicitly raised by this package."""


class MissingInputError(PricingError):
    """A source file or a table that a job reads does not exist."""


class MissingModelError(PricingError):
    """A model needed for scoring has not been saved."""


class NoDataError(PricingError):
    """No rows are available for model fitting or model selection."""


class FailedTestsError(PricingError):
    """At least one declared data quality test failed."""


class TooLargeError(PricingError):
    """A model component, such as a list of categorical levels, exceeds its size limit."""
