"""Represent a merge as a change set, so that a table can avoid rewriting unaffected data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Change:
    """Rows to insert, plus a one-to-one update of the existing rows.

    ``edit`` may be applied to any subset of the existing rows. ``affected`` selects the rows it
    modifies, and is None if there are none. ``in_place`` is true if the edit needs no shuffle.
    """

    added: DataFrame
    edit: Transform = lambda target_df: target_df
    affected: Transform | None = None
    in_place: bool = True

    def adding(self, df: DataFrame) -> Change:
        return replace(self, added=self.added.unionByName(df))

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Apply the updates and inserts to ``target_df`` and return all resulting rows."""
        return self.edit(target_df).unionByName(self.added, allowMissingColumns=True)
