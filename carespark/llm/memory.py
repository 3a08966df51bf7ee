"""Memory of the processes that run Python tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Hands freed memory back to the machine.

    Spark keeps a task's Python process for later tasks.  What its arrays took
    stays with the process after they are gone, and would add to what the
    next stages need.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
