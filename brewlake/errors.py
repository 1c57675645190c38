"""Exceptions for expected job failures."""


class JobError(RuntimeError):
    """A job could not complete. Any data it has committed is consistent."""


class MissingColumnsError(JobError):
    """A table is missing required columns."""


class FilesFailedError(JobError):
    """Some files failed and remain pending. All other files were processed."""


class UnknownKeysError(JobError):
    """A forecast was rejected because it has machines or products missing from the dimensions."""


class NoModelError(JobError):
    """A forecast was requested before its models were trained."""


class ConcurrentWriteError(JobError):
    """Another job modified a table while this job was writing to it. Retry the job."""
