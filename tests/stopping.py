"""Fault injection that simulates a job crashing between writes."""

from collections.abc import Callable
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from snaptrain.sources.workspace import Workspace


class Stopped(Exception):
    """Raised to simulate a crash."""


def restart_after_each_commit(job: Callable[[], object]) -> tuple[object, int]:
    """Crash and restart `job` after each new commit; return its result and the restart count."""
    original_write = Workspace._write
    seen_commits = set()

    def write_then_crash(workspace, table, rows, kind, label):
        result = original_write(workspace, table, rows, kind, label)
        if (table.name, label) in seen_commits:
            return result
        seen_commits.add((table.name, label))
        raise Stopped

    with patch.object(Workspace, "_write", write_then_crash):
        while True:
            try:
                return job(), len(seen_commits)
            except Stopped:
                continue
            except StreamingQueryException as error:
                if "Stopped" not in str(error):
                    raise
