"""A mapping of table name to DataFrame whose entries are built on first use."""

from __future__ import annotations


class LazyTables(dict):
    """A name -> DataFrame mapping whose entries are built on first access.

    Building a DataFrame costs a round of plan analysis, so a job that needs one
    table of a layer does not pay for the others.
    """

    def __init__(self):
        super().__init__()
        self._makers = {}

    def define(self, name, maker) -> None:
        self._makers[name] = maker

    def __missing__(self, name):
        if name not in self._makers:
            raise KeyError(name)
        value = self._makers[name]()
        self[name] = value
        return value

    def __contains__(self, name) -> bool:
        return name in self._makers

    def __iter__(self):
        return iter(self._makers)

    def __len__(self) -> int:
        return len(self._makers)

    def keys(self):
        return list(self._makers)

    def items(self):
        return [(k, self[k]) for k in self._makers]

    def values(self):
        return [self[k] for k in self._makers]
