"""Step completion tracking, so that long-running jobs can resume after an interruption."""

import hashlib
from collections.abc import Callable

from pyspark.sql import SparkSession

from namepoll.sources.filesystem import SharedPath

_END_STEP = "run"


def compute_fingerprint(premises: object) -> str:
    """Return a short hash of an output's dependencies, for change detection."""
    return hashlib.sha256(repr(premises).encode()).hexdigest()[:16]


class RunJournal:
    """Tracks a run in a numbered directory under `root`, with a marker file per completed step.

    The latest run is resumed if it is unfinished and has the same `premises` (everything its
    outputs depend on). Otherwise, a new run starts with no completed steps.

    Attributes:
        folder: The run directory, where the job may also store its own files.
    """

    def __init__(self, spark: SparkSession, root: str, premises: object):
        fingerprint = compute_fingerprint(premises)
        runs_dir = SharedPath(spark, root)
        run_count = len(runs_dir.entries())
        self.folder = runs_dir / f"{run_count:06d}-{fingerprint}"
        if not self.folder.exists() or self.is_complete(_END_STEP):
            self.folder = runs_dir / f"{run_count + 1:06d}-{fingerprint}"
            (self.folder / "started").touch()

    def is_complete(self, step: str) -> bool:
        """Return whether the step has completed in any attempt of this run."""
        return (self.folder / f"{step}.done").exists()

    def record(self, step: str) -> None:
        """Mark the step as complete, meaning that its output is fully written."""
        (self.folder / f"{step}.done").touch()

    def once(self, step: str, action: Callable[[], None]) -> None:
        """Run `action` and mark the step as complete, unless it has already completed."""
        if not self.is_complete(step):
            action()
            self.record(step)

    def finish(self) -> None:
        """Mark the run as finished, so that it is not resumed."""
        self.record(_END_STEP)
