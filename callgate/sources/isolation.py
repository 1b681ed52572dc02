"""Work on files that may end the process that reads them."""

from __future__ import annotations

import os
import pickle
import traceback
from collections.abc import Callable, Iterator, Sequence
from typing import Any


def surviving(work: Callable[[Any], Any], items: Sequence) -> Iterator:
    """``work`` of each item in order, or None for an item whose work ended its
    process or raised. Results are plain values, since they are pickled.

    A child process does the work and passes each result on at once. When it ends
    early, the item it was at is to blame, and a new child goes on after it: one
    more process for each such item, while the task and all other items carry on."""
    at = 0
    while at < len(items):
        read_end, write_end = os.pipe()
        child = os.fork()
        if child == 0:
            try:
                os.close(read_end)
                with os.fdopen(write_end, "wb") as results:
                    for item in items[at:]:
                        pickle.dump(work(item), results)
                        results.flush()
            except BaseException:
                traceback.print_exc()  # into the task's log
            finally:
                os._exit(0)  # the child must not run on as a second task
        os.close(write_end)
        try:
            with os.fdopen(read_end, "rb") as results:
                while at < len(items):
                    try:
                        result = pickle.load(results)
                    except (EOFError, pickle.UnpicklingError):
                        break
                    yield result
                    at += 1
        finally:
            os.waitpid(child, 0)
        if at < len(items):
            yield None
            at += 1
