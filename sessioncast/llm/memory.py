"""What Python workers keep between batches and tasks, within bounds."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa


#: Words whose hashes are kept. They are quickly hashed again, so that few suffice.
HASHED_WORDS = 100_000


class Recent(dict):
    """Results of ``make`` for the keys met last, between ``limit`` and twice as many."""

    def __init__(self, make: Callable, limit: int = 250_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        return self.put(key, self.make(key) if value is None else value)

    def put(self, key, value):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


@lru_cache(1)
def worker_state(make: Callable, *args):
    """``make(*args)``, made once in each worker; only the latest one is kept, as jobs follow each other."""
    return make(*args)


def forget_others() -> None:
    """Frees what earlier jobs keep in this worker, for jobs that keep nothing themselves."""
    worker_state.cache_clear()
    give_back()


def give_back() -> None:
    """Returns freed memory to the machine. Workers outlive their tasks, and would keep what large arrays took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
