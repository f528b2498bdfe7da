"""Exceptions that abort a job."""


class JobError(Exception):
    """Base class for job failures that an operator can fix."""


class MissingInputError(JobError):
    """A required input table or file does not exist."""


class IncompleteWriteError(JobError):
    """A table write is in progress or was interrupted, so some rows may be missing."""


class QualityGateError(JobError):
    """A batch of bars failed data quality checks; ``problems`` lists every violation."""

    def __init__(self, problems: list[str]):
        super().__init__("quality gate failed: " + "; ".join(problems))
        self.problems = problems
