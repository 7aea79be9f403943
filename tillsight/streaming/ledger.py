"""An append-only table for deduplicating micro-batches by key, however late duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, month, year
from pyspark.sql.types import StructType

from tillsight.errors import MissingInputError
from tillsight.operators.joins import filter_by_keys, union_all
from tillsight.sources import files
from tillsight.sources.literals import small_table
from tillsight.sources.versions import VersionedTable

MONTH_COLUMN = "purchase_month"
UNKNOWN_MONTH = 0
FAN_IN = 16
COMPACTION_LEVELS = 6


def with_purchase_month(rows: DataFrame) -> DataFrame:
    """Add the ledger's partition column: the month of ``order_date`` as a yyyymm integer."""
    return rows.withColumn(
        MONTH_COLUMN,
        coalesce(year("order_date") * 100 + month("order_date"), lit(UNKNOWN_MONTH)),
    )


class _Segment(NamedTuple):
    """A range of ``FAN_IN ** level`` consecutive batches; ``number`` is its zero-based index within the level."""

    level: int
    number: int

    @property
    def stop(self) -> int:
        return (self.number + 1) * FAN_IN**self.level


class Ledger:
    """Append-only table partitioned by batch and purchase month.

    A watermark would miss late duplicates, and streaming state without one would grow without bound.
    The table itself serves as the deduplication state instead. A duplicate has the same month as its
    original, so each batch is checked only against the keys in its own month partitions.

    Every ``FAN_IN`` segments at one level are compacted into one at the next, so the number of directories
    to read grows logarithmically with the batch count. Once fully written, a compacted segment supersedes
    its source segments. They are left in place but never read again, and can safely be deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark, self._schema = spark, schema
        level_paths = [
            folder,
            *(
                files.join(folder, f"merged-{level}")
                for level in range(1, COMPACTION_LEVELS)
            ),
        ]
        self._levels = [VersionedTable(spark, path) for path in level_paths]
        self._segments: list[_Segment] = []
        for level in reversed(range(COMPACTION_LEVELS)):
            while self._levels[level].has(
                number := self._batch_count() // FAN_IN**level
            ):
                self._segments.append(_Segment(level, number))

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Spark may replay a committed batch after a restart."""
        return batch_id < self._batch_count()

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Compact earlier batches as needed, then atomically append the next batch's new rows."""
        if batch_id != self._batch_count():
            raise MissingInputError(
                f"{self._levels[0].folder} lacks batch {self._batch_count()}"
            )
        while (
            len(tail := self._segments[-FAN_IN:]) == FAN_IN
            and tail[0].level == tail[-1].level < COMPACTION_LEVELS - 1
        ):
            compacted = _Segment(tail[0].level + 1, tail[0].number // FAN_IN)
            self._segments[-FAN_IN:] = [self._write(compacted, self._read(tail))]
        self._segments.append(self._write(_Segment(0, batch_id), rows))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._segments)

    def read_latest(self) -> DataFrame:
        """Read the latest committed batch."""
        return self._read(self._segments[-1:])

    def unseen(self, rows: DataFrame, key: Sequence[str], batch_id: int) -> DataFrame:
        """Return rows whose key is not in an earlier batch. Cache or materialize ``rows``, as it is read repeatedly."""
        prior_segments = [
            segment for segment in self._segments if segment.stop <= batch_id
        ]
        if not prior_segments:
            return rows
        month_counts = dict(rows.groupBy(MONTH_COLUMN).count().collect())
        existing_keys = (
            self._read(prior_segments)
            .filter(col(MONTH_COLUMN).isin(list(month_counts)))
            .select(*key)
        )
        return rows.join(
            filter_by_keys(
                existing_keys, rows.select(*key), sum(month_counts.values())
            ),
            list(key),
            "left_anti",
        )

    def _batch_count(self) -> int:
        return self._segments[-1].stop if self._segments else 0

    def _write(self, segment: _Segment, rows: DataFrame) -> _Segment:
        self._levels[segment.level].write(
            segment.number,
            rows.hint("rebalance", MONTH_COLUMN),
            partition_by=[MONTH_COLUMN],
        )
        return segment

    def _read(self, segments: Sequence[_Segment]) -> DataFrame:
        dfs = []
        for level, level_segments in groupby(segments, lambda segment: segment.level):
            table = self._levels[level]
            reader = self._spark.read.schema(self._schema).option(
                "basePath", table.folder
            )
            dfs.append(
                reader.parquet(
                    *(table.path(number) for _, number in level_segments)
                ).select(*self._schema.names)
            )
        return (
            union_all(dfs)
            if dfs
            else small_table(self._spark, [], self._schema.toDDL())
        )
