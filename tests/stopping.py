"""Fault injection for simulating a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(owner: object, method: str, after: bool = False) -> Iterator[None]:
    """Patch the method to raise and expect the block to fail. If ``after`` is set, run the original first."""
    original_method = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
