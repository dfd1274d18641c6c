"""Read and write web archives (WARC, ISO 28500) as DataFrames.

Each record is a row with ``headers`` (a map of field name to value) and ``block`` (the content bytes).
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, lower, map_filter, map_values

from reelhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    resolve_file_system,
    map_partitions,
    iter_batch_rows,
)
from reelhouse.sources.files import Location
from reelhouse.sources.scratch import materialize

WARC_RECORD_DDL = "headers map<string, string>, block binary"

type Fields = list[tuple[str, str]]


def header(name: str) -> Column:
    """Look up a header value by case-insensitive name, returning null if it is missing."""
    return get(
        map_values(map_filter("headers", lambda key, _: lower(key) == name.lower())), 0
    )


def parse_fields(lines: Iterable[str]) -> Fields:
    """Parse header lines into ordered (name, value) pairs. Leading whitespace marks a continuation line."""
    fields: Fields = []
    for line in lines:
        name, colon, value = line.partition(":")
        if fields and line.startswith((" ", "\t")):
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif colon:
            fields.append((name.strip(), value.strip()))
    return fields


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all archives at ``path``, decompressing ``.gz`` files.

    Tasks stream whole files, so there is no file size limit. Values of a repeated header are joined with commas.
    A corrupt or truncated file fails the job with an error that names the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, file_path = resolve_file_system(unquote(uri))
            with io.BufferedReader(fs.open_input_stream(file_path)) as stream:
                records, buffered_bytes = [], 0
                for record in _parse_records(stream, uri):
                    records.append(record)
                    if (
                        buffered_bytes := buffered_bytes + len(record[1]) + 1000
                    ) >= SLICE_BYTES:
                        yield list(zip(*records))
                        records, buffered_bytes = [], 0
                yield list(zip(*records))

    return map_partitions(
        spark.read.format("binaryFile").load(path).select("path"),
        read_partition,
        WARC_RECORD_DDL,
    )


def write_archives(records: DataFrame, output_dir: str) -> DataFrame:
    """Write one ``.warc.gz`` file per non-empty partition and return each ``file`` with its ``records`` count.

    ``output_dir`` must be new or empty. Each record is a separate gzip member with ``Content-Length`` set from
    its block. Null blocks are written as empty, and null header values are omitted. Files are written to a hidden
    temporary path and then renamed, so task retries are idempotent and readers never see a partial file.
    """
    target = Location(records.sparkSession, output_dir)
    if target.entries():
        raise FileExistsError(f"{output_dir} is not empty")
    uri = target.make_folder().absolute_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = resolve_file_system(uri)
        temp_path = f"{path}/.{uuid4().hex}"
        name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        count = 0
        with fs.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as stream:
            for count, (headers, block) in enumerate(
                (row for batch in batches for row in iter_batch_rows(batch)), 1
            ):
                stream.write(
                    gzip.compress(
                        _serialise_record(headers or [], block or b""),
                        compresslevel=6,
                        mtime=0,
                    )
                )
        if count:
            fs.move(temp_path, f"{path}/{name}")
            yield [[name], [count]]
        else:
            fs.delete_file(temp_path)

    manifest = materialize(
        map_partitions(
            records.select("headers", "block"),
            write_partition,
            "file string, records long",
        )
    )
    (target / "_SUCCESS").write_text()
    return manifest


def _serialise_record(headers: Fields, block: bytes) -> bytes:
    fields = [
        (name, value)
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    lines = (
        " ".join(f"{name}: {value}".splitlines())
        for name, value in [*fields, ("Content-Length", len(block))]
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _parse_records(stream: BinaryIO, uri: str) -> Iterator[tuple[Fields, bytes]]:
    for first_line in filter(bytes.strip, stream):
        lines = iter(
            lambda: stream.readline().rstrip(b"\r\n").decode(errors="replace"), ""
        )
        headers: dict[str, str] = {}
        for name, value in parse_fields(lines):
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        length = next(
            (
                value
                for name, value in headers.items()
                if name.lower() == "content-length"
            ),
            "",
        )
        if not first_line.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"{uri} holds something that is not a WARC record")
        if len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"{uri} ends within a record")
        yield list(headers.items()), block
