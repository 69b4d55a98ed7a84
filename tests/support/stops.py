"""Fault injection for simulating a job crash at a chosen commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tablewright.sources.outputs import Output


@contextmanager
def stopped_at(folder_suffix: str, committed: bool):
    """Inject a failure at the first commit to a matching output and assert that the block raises.

    The failure occurs just after the commit if ``committed`` is true, otherwise just before it.
    """
    original_commit = Output.commit

    def commit_or_fail(output, parts, **metadata):
        is_target = output.folder.endswith(folder_suffix)
        if committed or not is_target:
            original_commit(output, parts, **metadata)
        if is_target:
            raise OSError("planned stop")

    with (
        patch.object(Output, "commit", commit_or_fail),
        pytest.raises(Exception, match="planned stop"),
    ):
        yield
