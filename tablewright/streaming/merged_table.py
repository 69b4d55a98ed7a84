"""A merge-on-read table for streaming micro-batches."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablewright.errors import CheckpointError
from tablewright.sources.outputs import Output, parquet_writer

BUCKET = "_bucket"

# Older parts are compacted with newer ones once the newer ones reach this fraction of their size.
COMPACTION_RATIO = 0.5

# Maps part name to size in bytes, oldest part first.
PartSizes = dict[str, int]
Transform = Callable[[DataFrame], DataFrame]


class MergedTable:
    """A Parquet table containing the result of applying ``merge`` to all rows added so far.

    ``merge`` must preserve the schema and return the same result however its input was previously
    grouped or merged, as sums and last-write-wins rules do. Write cost therefore scales with the
    batch, not the table: each batch is stored as a new part, and parts are merged on read. To keep
    the part count low, parts are compacted once the newer ones approach the size of an older one.

    ``bucketing`` adds an integer ``BUCKET`` column, which must be equal for rows that merge with
    each other. The base data is then stored in one directory per bucket, and compaction rewrites
    only the buckets affected by new batches.

    The batch ID is committed atomically with its rows, so replaying a batch is idempotent.
    """

    def __init__(
        self,
        output: Output,
        schema: StructType,
        merge: Transform = lambda df: df,
        bucketing: Transform | None = None,
    ):
        self._output = output
        self._schema = schema
        self._merge = merge
        self._bucketing = bucketing

    def start_from(self, df: DataFrame) -> None:
        """Seed the table with already merged rows if it has no commits yet."""
        if not self._output.state():
            self._commit(self._settle(df), -1)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Its rows must already be merged within the batch."""
        parts, last_batch_id = self._state()
        if batch_id < last_batch_id:
            raise CheckpointError(
                f"{self._output.folder} is ahead of its stream's checkpoint"
            )
        if batch_id > last_batch_id:
            parts = self._folded(parts | self._write(df)) if parts else self._settle(df)
            self._commit(parts, batch_id)

    def compact(self) -> None:
        """Compact all batches into the base data, so that reads are plain scans."""
        parts, last_batch_id = self._state()
        if _needs_merging(parts):
            self._commit(self._compacted(parts), last_batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts, _ = self._state()
        return self._read(parts)

    def _folded(self, parts: PartSizes) -> PartSizes:
        batch_parts = _get_batch_parts(parts)
        newer_bytes = sum(parts[name] for name in batch_parts)
        if 0 < (sum(parts.values()) - newer_bytes) * COMPACTION_RATIO <= newer_bytes:
            return self._compacted(parts)
        for start, name in enumerate(batch_parts[:-1]):
            newer_bytes -= parts[name]
            if newer_bytes >= parts[name] * COMPACTION_RATIO:
                return _exclude_parts(parts, batch_parts[start:]) | self._write(
                    self._read(batch_parts[start:])
                )
        return parts

    def _compacted(self, parts: PartSizes) -> PartSizes:
        parts_to_rewrite = _get_batch_parts(parts)
        if self._bucketing:
            buckets_df = (
                self._bucketing(self._scan(parts_to_rewrite)).select(BUCKET).distinct()
            )
            affected_partitions = {
                f"{BUCKET}={bucket}" for (bucket,) in buckets_df.collect()
            }
            parts_to_rewrite += [
                name for name in parts if name.partition("/")[2] in affected_partitions
            ]
        return _exclude_parts(parts, parts_to_rewrite) | self._settle(
            self._read(parts_to_rewrite)
        )

    def _read(self, part_names: Collection[str]) -> DataFrame:
        df = self._scan(part_names)
        return self._merge(df) if _needs_merging(part_names) else df

    def _scan(self, part_names: Iterable[str]) -> DataFrame:
        return self._output.spark.read.schema(self._schema).parquet(
            *map(self._output.path, part_names)
        )

    def _write(self, df: DataFrame) -> PartSizes:
        return self._measured([self._output.write_part(df)])

    def _settle(self, merged_df: DataFrame) -> PartSizes:
        if not self._bucketing:
            return self._write(merged_df)
        # Rebalancing co-locates each bucket's rows while splitting skewed buckets across tasks.
        bucketed_df = self._bucketing(merged_df).hint("rebalance", BUCKET)
        part = self._output.write_part(
            bucketed_df, lambda df: parquet_writer(df).partitionBy(BUCKET)
        )
        return self._measured(self._output.partitions(part))

    def _measured(self, part_names: Iterable[str]) -> PartSizes:
        return {
            name: self._output.files.size(self._output.path(name))
            for name in part_names
        }

    def _state(self) -> tuple[PartSizes, int]:
        state = self._output.state()
        return (
            (dict(zip(state["parts"], state["sizes"])), state["batch_id"])
            if state
            else ({}, -1)
        )

    def _commit(self, parts: PartSizes, batch_id: int) -> None:
        sizes = list(parts.values())
        schema = self._schema.jsonValue()
        self._output.commit(list(parts), sizes=sizes, batch_id=batch_id, schema=schema)


def _get_batch_parts(part_names: Iterable[str]) -> list[str]:
    """Return the parts that are not bucket partitions."""
    return [name for name in part_names if "/" not in name]


def _needs_merging(part_names: Collection[str]) -> bool:
    return len(part_names) > 1 and bool(_get_batch_parts(part_names))


def _exclude_parts(parts: PartSizes, part_names: Iterable[str]) -> PartSizes:
    excluded = set(part_names)
    return {name: size for name, size in parts.items() if name not in excluded}
