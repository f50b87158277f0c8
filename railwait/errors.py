"""Operational errors that are reported without a stack trace."""


class JobFailed(RuntimeError):
    """Raised when a job rejects its input or exceeds a limit. The message gives the cause."""
