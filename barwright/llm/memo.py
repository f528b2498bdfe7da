"""A bounded memoization cache for high-frequency words."""

from collections.abc import Callable, Hashable

MAX_ENTRIES = 400_000
MAX_KEY_LENGTH = 64


class MemoCache(dict):
    """A dict that fills missing entries with ``compute(key)``. Long keys are not cached.

    When full, it evicts the newest half of its entries, since frequent keys tend to be seen first.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: Hashable):
        value = self.compute(key)
        if len(key) <= MAX_KEY_LENGTH:
            if len(self) >= MAX_ENTRIES:
                for _ in range(MAX_ENTRIES // 2):
                    self.popitem()
            self[key] = value
        return value
