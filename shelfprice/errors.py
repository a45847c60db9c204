"""Job errors that an operator can resolve without reading the code."""


class JobError(Exception):
    """A job cannot start with the given inputs."""


class EmptyInputError(JobError):
    """A required input table is empty."""


class MissingTableError(JobError):
    """The upstream job has not written a table yet, or not for the requested date."""


class MissingModelError(JobError):
    """A required model has not been saved."""


class IncompatibleTableError(JobError):
    """A stored table was built with different rules than the downstream job requires."""


class InputModifiedError(JobError):
    """An already ingested file was rewritten, and the stream would miss the change."""
