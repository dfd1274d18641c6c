"""Running Python inside tasks: on slices of bounded size, and with the library present on every executor."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.sources.shipping import ship_library

SLICE_BYTES = 4 << 20

type Columns = Sequence[Sequence]


def map_partitions(
    rows: DataFrame,
    convert: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Let ``convert`` turn a partition's slices into lists of columns. A slice is one row or at most 4 MB."""
    ship_library(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in convert(
            piece for batch in batches for piece in _split_batch(batch)
        ):
            if columns:
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.record_batch(arrays, fields)

    return rows.mapInArrow(run, schema)


def map_rows(
    rows: DataFrame, convert: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """All rows that ``convert`` yields when it is called with the values of each row."""

    def run(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for piece in slices:
            yield list(
                zip(
                    *(
                        made
                        for values in iter_batch_rows(piece)
                        for made in convert(*values)
                    )
                )
            )

    return map_partitions(rows, run, schema)


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of an absolute Hadoop URI, for a task that streams a file."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return FileSystem.from_uri("/" + rest.lstrip("/"))
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        half = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, half))
        yield from _split_batch(batch.slice(half))
    elif batch.num_rows:
        yield batch
