"""Fault injection helpers for table commits."""

from contextlib import contextmanager

import pytest

from tickloom.sources import files


@contextmanager
def failing_commits(table_suffix, after=0, times=None):
    """Fail commits to the table whose path ends in ``table_suffix``, after ``after`` successes.

    Yields the list of failed commit paths. If ``times`` is set, at most that many commits fail.
    """
    original_publish = files.publish_folder
    succeeded = []
    failed = []

    def flaky_publish(spark, staged, target):
        if target.rsplit("/", 1)[0].removesuffix("/_log").endswith(table_suffix):
            if len(succeeded) >= after and (times is None or len(failed) < times):
                failed.append(target)
                raise OSError("simulated outage")
            succeeded.append(target)
        original_publish(spark, staged, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_folder", flaky_publish)
        yield failed


@contextmanager
def crash_at(table_suffix, after=0):
    """Inject a commit failure for one table and assert that the enclosed job raises it."""
    with failing_commits(table_suffix, after), pytest.raises(
        Exception, match="simulated outage"
    ):
        yield
