"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

import itertools
from unittest import mock


class Stop(Exception):
    """Raised to simulate a job failure."""


def inject_failure(target, attribute: str, call: int = 1, after: bool = False):
    """Return a patch that makes a function or method raise `Stop` on call number `call`.

    The exception is raised before the call runs, or once it returns if `after` is true.
    """
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    return mock.patch.object(target, attribute, wrapper)
