"""Merge-on-read upserts for file formats that do not support MERGE."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelhouse.operators.survivors import Order, deduplicate_by_order
from reelhouse.sources.lakehouse import Lakehouse, Table


@dataclass(frozen=True, eq=False)
class MergeOnReadTable:
    """A table that deduplicates on read, keeping the first row per key by ``order`` across all merged batches.

    Merges are append-only, so their cost depends only on the batch size, and late, duplicate or partially
    written batches are tolerated. Concurrent writers are not supported.
    """

    lake: Lakehouse
    table: Table
    keys: Sequence[str]
    order: Order

    def read(self) -> DataFrame:
        return deduplicate_by_order(
            self.lake.read_or_empty(self.table), self.keys, self.order
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, which should already be deduplicated to its top-ranked row per key."""
        write_fn = self.lake.append if self.lake.has(self.table) else self.lake.replace
        write_fn(self.table, batch_df)

    def compact(self) -> None:
        """Rewrite the table without superseded rows to speed up reads."""
        self.lake.replace(self.table, self.read())
