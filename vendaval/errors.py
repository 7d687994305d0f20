"""Exceptions raised to abort a job."""


class JobError(Exception):
    """Base class for job failures. Tables remain in the state committed by the last completed step."""


class MissingFeedError(JobError):
    """A required feed was not delivered."""


class MissingColumnsError(JobError):
    """An input is missing required columns."""


class EmptyInputError(JobError):
    """An input has no rows, which indicates an upstream failure."""


class MissingValuesError(JobError):
    """A required column contains nulls."""


class StaleRunError(JobError):
    """A later run has already staged its feed, so this run would overwrite newer statuses with stale ones."""


class FeedConflictError(JobError):
    """A run received a feed that differs from the one it landed. Replacing a feed requires reprocessing."""


class ConcurrentWriteError(JobError):
    """Another job committed to the same warehouse first."""
