"""Fault injection for simulating node loss at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopping_at(owner: object, name: str, after: int = 0) -> Iterator[None]:
    """Patch ``owner.name`` to allow ``after`` calls and then fail; assert that the block raises."""
    original = getattr(owner, name)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        # Streaming queries wrap the original exception, so match only on the message.
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
