"""Read the landing zone, which holds supplier CSV files and logged exchange rate API calls.

    <landing>/csv/source_name=<table>/drop=<UTC time>/[file_id=<n>/]<any folders and files>
    <landing>/<one of five fixed names>.csv
    <landing>/rates/<any name>

Drops are named by timestamp, e.g. ``20260330T083000.000000Z``. Multiline CSV files are not splittable, so large
deliveries should use several files, each with a header. Fixed-name files are overwritten by each delivery,
so deliveries are identified by modification time. Hidden and empty files are not listed.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_json,
    inline,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    trim,
    try_element_at,
    try_to_timestamp,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelhouse.functions.dates import format_utc_timestamp
from reelhouse.operators.joins import union_by_name
from reelhouse.operators.schemas import create_empty_df
from reelhouse.sources.files import Location

DROP_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"
RATE_CALL_DDL = "response_id bigint, fetched_at timestamp, json_text string"
# Holds the raw text of records with too few or too many fields.
CORRUPT_RECORD_COLUMN = "flawed_text"

# Maps the fixed file names delivered to the landing zone root to their sources.
SOURCE_BY_FILE_NAME = {
    "movies_info_TMDB_IMDB.csv": "movies_info",
    "movies_financials_IMDB_TMDB.csv": "movies_financials",
    "movies_metrics_IMDB_TMDB.csv": "movies_metrics",
    "credits_and_tags_IMDB_TMDB.csv": "credits_and_tags",
    "movies_reviews.csv": "movies_reviews",
}
# Maps supplier header names to Bronze column names where they differ.
HEADER_ALIASES = {
    "averageRating": "average_rating",
    "numVotes": "num_votes",
    "cast": "cast_names",
}

# Spark's defaults split records at quoted line breaks, shift columns after a doubled quote or a NUL,
# and fail the whole file if one record exceeds roughly 20,000 fields.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "maxColumns": 2**20,
}
_FIXED_NAME_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_DROP_CSV_OPTIONS = {**_FIXED_NAME_CSV_OPTIONS, "lineSep": "\n"}

_LANDING_PATH_PATTERN = (
    r"^csv/source_name=([^/]*)/drop=(\d{8}T\d{6}(?:\.\d{6})?Z)/(?:file_id=(-?\d+)/)?"
)
_HEADER_BYTES = 4096


class LandedFile(NamedTuple):
    """One file delivery, identified by ``file``: the relative ``path``, plus the modification time for fixed names."""

    file: str
    path: str
    source_name: str | None
    drop: str | None
    file_id: int | None
    bytes: int

    @property
    def has_fixed_name(self) -> bool:
        return self.path in SOURCE_BY_FILE_NAME


LANDED_FILE_DDL = "file string, path string, source_name string, drop string, file_id bigint, bytes bigint"


def landed_at(drop_name: Column | str = "drop") -> Column:
    """Parse a drop name as a timestamp, returning null if it is invalid."""
    return try_to_timestamp(drop_name, lit(DROP_TIMESTAMP_FORMAT + "X"))


def format_drop_name(timestamp: Column | str) -> Column:
    """Format a timestamp as a drop name in UTC."""
    return format_utc_timestamp(timestamp, DROP_TIMESTAMP_FORMAT + "'Z'")


def expected_header(columns_by_source: Mapping[str, Sequence[str]]) -> Column:
    """Return the expected header for the row's ``source_name``, or null for an unknown source."""
    return _map_lookup(
        {source: ",".join(columns) for source, columns in columns_by_source.items()},
        "source_name",
    )


class Landing:
    """Readers for one landing directory. Every CSV row includes the ``path`` of its source file.

    ``clock`` sets the ingestion time of new fixed-name files and defaults to the latest of their modification times.
    """

    def __init__(
        self, spark: SparkSession, root: str, clock: datetime | None = None
    ) -> None:
        self.spark = spark
        self.clock = clock
        self.root = Location(spark, root)
        self.csv = self.root / "csv"
        self.rates = self.root / "rates"

    def source_folder(self, source: str) -> Location:
        return self.csv / f"source_name={source}"

    def files(self, paths: Sequence[str] = ()) -> DataFrame:
        """List ``LandedFile`` metadata for all files, or only those at ``paths``, without opening them.

        ``drop`` is null for files that match no supported layout.
        """
        locations = [
            self.root / path
            for path in paths or self.root.entries()
            if path != "rates" and path[0] not in "._"
        ]
        if not locations:
            return create_empty_df(self.spark, StructType.fromDDL(LANDED_FILE_DDL))
        files_df = self.spark.read.load(
            [location.pattern() for location in locations],
            "binaryFile",
            recursiveFileLookup=True,
        )
        source, drop, file_id = (
            regexp_extract("path", _LANDING_PATH_PATTERN, group) for group in (1, 2, 3)
        )
        fixed_name_source = _map_lookup(SOURCE_BY_FILE_NAME, "path")
        modified_at = format_drop_name("modificationTime")
        return files_df.withColumn("path", self._relative_path()).select(
            concat_ws(
                "@", "path", when(fixed_name_source.isNotNull(), modified_at)
            ).alias("file"),
            "path",
            coalesce(fixed_name_source, source).alias("source_name"),
            when(fixed_name_source.isNotNull(), modified_at)
            .when(landed_at(drop).isNotNull(), drop)
            .alias("drop"),
            file_id.try_cast("bigint").alias("file_id"),
            col("length").alias("bytes"),
        )

    def verdict(
        self, file: LandedFile, columns_by_source: Mapping[str, Sequence[str]]
    ) -> str:
        """Validate a file and return 'accepted', 'misplaced', 'unknown_source' or 'bad_header'.

        Only the first bytes are read. The header of a file in a drop must match its source's columns exactly;
        the header of a fixed-name file only needs to include them all.
        """
        if file.drop is None:
            return "misplaced"
        if (columns := columns_by_source.get(file.source_name)) is None:
            return "unknown_source"
        header = self._header(file)
        is_valid_header = (
            set(columns) <= set(header)
            if file.has_fixed_name
            else header == list(columns)
        )
        return "accepted" if is_valid_header else "bad_header"

    def records(self, files: Sequence[LandedFile], columns: Sequence[str]) -> DataFrame:
        """Read one source's accepted files as untrimmed strings. Missing fields are null; extra fields are dropped."""

        def read_csv(
            paths: Sequence[str], header: Sequence[str], options: Mapping[str, object]
        ) -> DataFrame:
            df = self.spark.read.csv(
                [(self.root / path).pattern() for path in paths],
                _build_string_ddl(header),
                **options,
            )
            # Prevent column pruning: the CSV reader only detects a wrong field count when it parses every field.
            parsed_df = df.select(
                inline(array(struct("*", self._relative_path().alias("path"))))
            )
            return parsed_df.select(*columns, CORRUPT_RECORD_COLUMN, "path")

        def align_columns(header: list[str]) -> list[str]:
            name_by_index = {header.index(name): name for name in columns}
            return [name_by_index.get(i, f"unused_{i}") for i in range(len(header))]

        fixed_name_dfs = [
            read_csv(
                [file.path], align_columns(self._header(file)), _FIXED_NAME_CSV_OPTIONS
            )
            for file in files
            if file.has_fixed_name
        ]
        drop_paths = [file.path for file in files if not file.has_fixed_name]
        return union_by_name(
            [*fixed_name_dfs, read_csv(drop_paths, columns, _DROP_CSV_OPTIONS)]
            if drop_paths
            else fixed_name_dfs
        )

    def record_stream(
        self, source: str, columns: Sequence[str], max_files_per_trigger: int
    ) -> DataFrame:
        """Like ``records``, but stream all files in a source's drops as they arrive."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True
        )
        df = reader.csv(
            self.source_folder(source).uri,
            _build_string_ddl(columns),
            **_DROP_CSV_OPTIONS,
        )
        return df.withColumn("path", self._relative_path())

    def rate_calls(self) -> DataFrame:
        """Read the exchange rate API log, which has one JSON line per call containing the raw response body.

        A malformed line gets a null ``fetched_at``, its text as ``json_text`` and its hash as ``response_id``.
        """
        lines = self.spark.read.text(self.rates.uri).where(trim("value") != "")
        call = from_json("value", f"{RATE_CALL_DDL}, _corrupt_record string")
        is_valid = (
            call["_corrupt_record"].isNull()
            & call["response_id"].isNotNull()
            & call["fetched_at"].isNotNull()
        )
        return lines.select(
            when(is_valid, call["response_id"])
            .otherwise(xxhash64("value"))
            .alias("response_id"),
            when(is_valid, call["fetched_at"]).alias("fetched_at"),
            when(is_valid, call["json_text"])
            .otherwise(col("value"))
            .alias("json_text"),
        )

    def _header(self, file: LandedFile) -> list[str]:
        line = (
            (self.root / file.path)
            .first_bytes(_HEADER_BYTES)
            .partition(b"\n")[0]
            .decode(errors="replace")
        )
        if not file.has_fixed_name:
            return line.split(",")
        names = next(csv.reader(line.removeprefix("\ufeff").splitlines()), [])
        return [HEADER_ALIASES.get(name, name) for name in names]

    def _relative_path(self) -> Column:
        path = regexp_replace("_metadata.file_path", "^[^:]*:(//[^/]*)?", "")
        decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
        return substr(decoded_path, lit(len(self.root.absolute_path().rstrip("/")) + 2))


def _map_lookup(mapping: Mapping[str, str], key_column: str) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key_column
    )


def _build_string_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in [*columns, CORRUPT_RECORD_COLUMN])
