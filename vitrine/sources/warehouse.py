"""Folder layout of one deployment: tables, quarantines and job progress."""

from __future__ import annotations

from dataclasses import dataclass

from vitrine.specs import TableSpec


@dataclass(frozen=True)
class Warehouse:
    """Tables live under ``<root>/<database>/<table>``; side outputs beside them."""

    root: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.database}/{spec.name}"

    def database_location(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.database}"

    def quarantine(self, spec: TableSpec) -> str:
        return f"{self.root}/quarantine/{spec.name}"

    def progress(self, name: str) -> str:
        return f"{self.root}/_progress/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"
