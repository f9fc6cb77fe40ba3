"""Logging and fail-fast error handling for workflow stages."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StageFailure(RuntimeError):
    """Raised when a workflow stage fails, preventing later stages from running."""


@contextmanager
def stage(workflow: str, name: str) -> Iterator[None]:
    """Log the start of a stage and wrap any error in a ``StageFailure`` with the stage name."""
    log.info("%s: %s", workflow, name)
    try:
        yield
    except Exception as error:
        log.exception("%s: %s failed", workflow, name)
        raise StageFailure(f"The {name} stage failed.") from error
