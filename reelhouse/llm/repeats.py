"""Remove long passages that occur more than once in a corpus, using a sharded suffix index.

Texts are split into fragments so that all occurrences of a window share an anchor. Identical fragments are
deduplicated into one variant with a count, so a million copies cost the same to index as one. All variants of
an anchor go into the same batch, whose Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array
are built column by column. A window is repeated if its suffix shares that many bytes with an adjacent suffix,
or if its variant has multiple copies. An anchor that occurs once cannot contain a repeat, so most of a clean
corpus is never shuffled as fragments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from reelhouse.llm import column_bwt
from reelhouse.llm.columns import row_key, text_or_empty
from reelhouse.llm.fragments import split_into_fragments
from reelhouse.llm.tasks import (
    Columns,
    resolve_file_system,
    map_partitions,
    map_rows,
    iter_batch_rows,
)
from reelhouse.operators.joins import skew_aware_join, union_by_name
from reelhouse.sources.scratch import materialize, create_scratch_folder

# Whole anchor groups are added to a batch until it has this many strings, to amortize NumPy call overhead.
_STRINGS_PER_BATCH = 4096


@dataclass(frozen=True)
class _SearchConfig:
    window_bytes: int
    anchor_bytes: int
    max_variants: int
    folder: str


def remove_repeated_passages(
    documents: DataFrame, window_bytes: int = 400, max_variants: int = 20_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each input row.

    Texts are processed as UTF-8 bytes. A byte is removed if it is in a window of ``window_bytes`` that also occurs
    at another position, in any row, overlapping or not. All occurrences are removed, so no tie-breaking is needed.
    Spans are maximal runs with ``start`` and exclusive ``end``; as they may split a character, ``kept`` is binary.
    An anchor with more than ``max_variants`` distinct fragments is split further, without affecting the result.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are not truncated.
    Duplicate rows count as repeats of each other and each produce an output row, as do rows with null ids.
    Other columns are ignored. Empty input produces empty output.
    """
    if not 1 <= window_bytes <= 10_000 or max_variants < 1:
        raise ValueError(
            "the window must have 1 to 10,000 bytes, and an anchor room for a variant"
        )
    scratch_uri = create_scratch_folder(
        documents.sparkSession, "suffix-index"
    ).absolute_uri()
    texts = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    runs = _find_repeated_windows(
        texts,
        _SearchConfig(window_bytes, (window_bytes + 3) // 4, max_variants, scratch_uri),
    )
    span = array("start", col("start") + col("windows") + (window_bytes - 1))
    spans_by_key = runs.groupBy("key").agg(sort_array(collect_set(span)).alias("spans"))
    texts_with_spans = texts.join(spans_by_key, "key", "left").select(
        "key.doc_id", "data", "spans"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_rows(texts_with_spans, _remove_spans, schema)


def _find_repeated_windows(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Find runs of repeated windows in ``(key, data)`` rows. Return their ``key``, ``start`` and ``windows`` count."""
    fragments = materialize(_extract_fragments(texts, config))
    repeated_anchors = (
        fragments.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    occurrences = materialize(
        skew_aware_join(fragments, repeated_anchors, "anchor", "semi")
    )

    representative = F.min(struct("key", "start", "windows", "lead")).alias("example")
    variants = occurrences.groupBy("anchor", "digest").agg(
        count("*").alias("copies"), representative
    )
    variants = materialize(variants.select("anchor", "digest", "copies", "example.*"))
    multi_variant_anchors = materialize(
        variants.groupBy("anchor").count().where("count > 1")
    )
    is_skewed = (col("count") > config.max_variants) & lit(
        config.anchor_bytes < config.window_bytes
    )

    def load_variants(anchors: DataFrame) -> DataFrame:
        return _with_variant_bytes(
            skew_aware_join(variants, anchors.select("anchor"), "anchor", "semi"),
            texts,
            config.window_bytes,
        )

    repeat_dfs = [
        variants.where("copies > 1").select(
            "anchor", "digest", lit(0).alias("start"), "windows"
        ),
        _find_repeats_with_index(
            load_variants(multi_variant_anchors.where(~is_skewed)), config
        ),
    ]
    if not multi_variant_anchors.where(is_skewed).isEmpty():
        # Using the whole window as the anchor splits a skewed anchor into groups of identical windows.
        skewed_variants = load_variants(multi_variant_anchors.where(is_skewed)).select(
            struct("anchor", "digest").alias("key"), "data"
        )
        skewed_repeats = _find_repeated_windows(
            materialize(skewed_variants),
            replace(config, anchor_bytes=config.window_bytes),
        )
        repeat_dfs.append(skewed_repeats.select("key.*", "start", "windows"))

    fragment_offsets = occurrences.select(
        "anchor", "digest", "key", col("start").alias("offset")
    )
    repeats_with_offsets = skew_aware_join(
        fragment_offsets, union_by_name(repeat_dfs), ["anchor", "digest"]
    )
    return repeats_with_offsets.select(
        "key", (col("offset") + col("start")).alias("start"), "windows"
    )


def _extract_fragments(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    def split_texts(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in record_batches:
            fragment_lists = (
                split_into_fragments(data, config.window_bytes, config.anchor_bytes)
                for data in batch["data"].to_pylist()
            )
            fragment_arrays = [
                np.array(fragments, np.int64).reshape(-1, 5)
                for fragments in fragment_lists
            ]
            row_indices = np.repeat(
                np.arange(len(fragment_arrays)), list(map(len, fragment_arrays))
            )
            yield [batch["key"].take(row_indices), *np.concatenate(fragment_arrays).T]

    key_type = texts.schema["key"].dataType.simpleString()
    return map_partitions(
        texts,
        split_texts,
        f"key {key_type}, anchor long, digest long, lead int, start int, windows int",
    )


def _with_variant_bytes(
    variants: DataFrame, texts: DataFrame, window_bytes: int
) -> DataFrame:
    """Add each variant's bytes as ``data``. Variants are grouped by key first, so each text is joined only once."""

    def add_bytes(variant: Column) -> Column:
        return variant.withField(
            "data",
            substring("data", variant.start + 1, variant.windows + (window_bytes - 1)),
        )

    variant_list = collect_list(
        struct("anchor", "digest", "lead", "start", "windows")
    ).alias("wanted")
    joined = texts.join(variants.groupBy("key").agg(variant_list), "key")
    return joined.select(inline(transform("wanted", add_bytes))).select(
        "anchor", "digest", "lead", "data"
    )


def _find_repeats_with_index(variants: DataFrame, config: _SearchConfig) -> DataFrame:
    def search_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for variant_batch in _batch_rows(
            row for batch in record_batches for row in iter_batch_rows(batch)
        ):
            anchors, digests, leads, strings = zip(*variant_batch)
            start_columns = max(leads) - np.array(leads)
            edges = np.diff(
                _mark_duplicate_windows(strings, start_columns, config),
                prepend=False,
                append=False,
            )
            rows, columns = np.divmod(np.flatnonzero(edges), edges.shape[1])
            rows = rows[::2]
            starts = columns[::2]
            stops = columns[1::2]
            yield [
                np.array(anchors)[rows],
                np.array(digests)[rows],
                starts - start_columns[rows],
                stops - starts,
            ]

    partitioned = variants.repartition("anchor").sortWithinPartitions("anchor")
    return map_partitions(
        partitioned,
        search_partition,
        "anchor long, digest long, start int, windows int",
    )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch: list[tuple] = []
    for _, variants in groupby(rows, itemgetter(0)):
        batch += variants
        if len(batch) >= _STRINGS_PER_BATCH:
            yield batch
            batch = []
    if batch:
        yield batch


def _mark_duplicate_windows(
    strings: tuple[bytes, ...], start_columns: np.ndarray, config: _SearchConfig
) -> np.ndarray:
    """Return a boolean (string, column) mask marking the start of each window that also occurs in another string."""
    end_columns = start_columns + list(map(len, strings))
    columns = np.arange(end_columns.max())
    in_bounds = (start_columns[:, None] <= columns) & (columns < end_columns[:, None])
    symbols = np.full(in_bounds.shape, column_bwt.END_MARKER, column_bwt.SYMBOL)
    symbols[in_bounds] = (
        np.frombuffer(b"".join(strings), np.uint8).astype(column_bwt.SYMBOL) + 1
    )

    fs, base_path = resolve_file_system(f"{config.folder}/{uuid4().hex}")
    paths = (f"{base_path}.bwt", f"{base_path}.lcp")
    with fs.open_output_stream(paths[0]) as bwt_stream, fs.open_output_stream(
        paths[1]
    ) as lcp_stream:
        column_bwt.build(symbols.T.copy(), bwt_stream, lcp_stream)
    duplicate_mask = np.zeros(symbols.T.shape, bool)
    with fs.open_input_stream(paths[0]) as bwt_stream, fs.open_input_stream(
        paths[1]
    ) as lcp_stream:
        for column, (order, lcp) in zip(
            duplicate_mask[::-1],
            column_bwt.read_index_segments(len(strings), bwt_stream, lcp_stream),
        ):
            is_match = lcp >= config.window_bytes
            column[order[is_match[:-1] | is_match[1:]]] = True
    for path in paths:
        fs.delete_file(path)
    return duplicate_mask.T


def _remove_spans(
    doc_id: int | None, data: bytes, spans: list[list[int]] | None
) -> list[tuple]:
    merged_spans: list[tuple[int, int]] = []
    for start, end in spans or ():
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(end, merged_spans[-1][1]))
        else:
            merged_spans.append((start, end))
    bounds = [0, *(bound for span in merged_spans for bound in span), len(data)]
    return [
        (
            doc_id,
            len(data),
            merged_spans,
            b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
        )
    ]
