"""Mapping between modes and folder names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import when


@dataclass(frozen=True)
class ModeFolders:
    """Maps each mode to a folder of the same name, or to its ``renamed`` value (e.g. a number)."""

    renamed: Mapping[str, str] = field(default_factory=dict)

    def of(self, mode: str) -> str:
        """Return the folder name for a mode."""
        return self.renamed.get(mode, mode)

    def mode_in(self, folder_col: Column) -> Column:
        """Return an expression that maps a folder name back to its mode."""
        mode_col = folder_col
        for mode, folder_name in self.renamed.items():
            mode_col = when(folder_col == folder_name, mode).otherwise(mode_col)
        return mode_col
