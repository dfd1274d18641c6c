"""Extract articles from web pages using per-host wrapper induction.

The first pass reduces each page to its shape (its tag structure with repetitions collapsed) and aggregates
slot statistics by host and shape. Each host's shapes are aligned into a wrapper that separates article slots
from boilerplate slots. The second pass keeps the blocks in the article slots. All pages contribute, but the
alignment cost of a host depends on its number of distinct shapes. Hosts with many shapes are aligned in
partitions, and the partial wrappers are then merged.
"""

from __future__ import annotations

import json
import pickle
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log2,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelhouse.llm.article_slots import (
    SlotStats,
    select_article_slots,
    find_content_slots,
    build_layouts,
    merge_slot_stats,
)
from reelhouse.llm.columns import text_or_empty
from reelhouse.llm.markup import Block, parse_page
from reelhouse.llm.tasks import map_rows
from reelhouse.llm.wrappers import Term, build_page_expression, from_outline, merge
from reelhouse.operators.joins import skew_aware_join
from reelhouse.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_PARTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "part": pa.int64(),
        "summary": pa.binary(),
        "alignment": pa.binary(),
    }
)
_LAYOUTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "part": pa.int64(),
        "layout": pa.binary(),
        "wrapper": pa.string(),
    }
)


def infer_wrappers(pages: DataFrame, shapes_per_wrapper: int = 200) -> DataFrame:
    """Return the article ``slots`` for each ``host`` and ``shape``, skipping pages without text.

    A host's shapes are hash-partitioned into groups of up to about ``shapes_per_wrapper``, which are aligned in
    parallel and merged into one wrapper. Slots are classified using all of the host's pages, so the partition size
    does not affect the result. One row per host also contains the ``wrapper`` as a string.
    """
    slots = materialize(_aggregate_slot_stats(pages))
    partition_bits = ceil(log2(ceil(count("*") / shapes_per_wrapper)))
    part_counts = (
        slots.where("slot = 0")
        .groupBy("host")
        .agg(F.pow(2, partition_bits).cast("long").alias("parts"))
    )
    partitioned = skew_aware_join(slots, part_counts, "host").withColumn(
        "part", pmod("shape", "parts")
    )
    parts = materialize(
        partitioned.groupBy("host", "part").applyInArrow(
            _align_shapes, from_arrow_schema(_PARTS_SCHEMA)
        )
    )
    layouts = (
        parts.drop("alignment")
        .groupBy("host")
        .applyInArrow(_merge_parts, from_arrow_schema(_LAYOUTS_SCHEMA))
    )
    joined = parts.join(layouts, ["host", "part"]).select(
        "host", "alignment", "layout", "wrapper"
    )
    return map_rows(
        joined,
        _select_slots_per_shape,
        "host string, shape long, slots array<int>, wrapper string",
    )


def extract_articles(pages: DataFrame, shapes_per_wrapper: int = 200) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from ``html`` for each input row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in page
    order. For a host with a single page, extraction relies on that page's markup alone. Duplicate pages count
    once, even if they differ in link lists, in marked boilerplate or outside ``<article>`` and ``<main>``.

    Null or empty HTML yields empty text; long or truncated pages are parsed in full. Pages without a host are
    treated as one site. Rows with null ids and duplicate rows are preserved, other columns are ignored, and
    empty input yields empty output.
    """
    wrappers = materialize(
        infer_wrappers(pages, shapes_per_wrapper).select("shape", "slots")
    )
    schema = "page_id long, url string, shape long, blocks array<string>, block_slots array<int>"
    joined = skew_aware_join(
        map_rows(_prepare_pages(pages), _assign_blocks_to_slots, schema),
        wrappers,
        "shape",
        "left",
    )
    article_blocks = F.filter(
        "blocks", lambda _, i: array_contains("slots", col("block_slots")[i])
    )
    return joined.select(
        "page_id", "url", array_join(article_blocks, "\n").alias("text")
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    url = make_valid_utf8(col("url").cast("string"))
    host = regexp_extract(lower(coalesce(url, lit(""))), _HOST_PATTERN, 1)
    columns = (
        col("page_id").cast("long"),
        url,
        host,
        make_valid_utf8(text_or_empty("html")),
    )
    return pages.select(*columns).toDF("page_id", "url", "host", "html")


def _aggregate_slot_stats(pages: DataFrame) -> DataFrame:
    """Aggregate ``SlotStats`` by host, shape and slot. Only a shape's first slot carries the outline."""
    slot_rows = map_rows(
        _prepare_pages(pages).select("host", "html"),
        _extract_slot_rows,
        "host string, shape long, slot int, outline string, article long, chars long, link_chars long, hash long",
    )
    keys = ("host", "shape", "slot", "outline")
    deduped = slot_rows.groupBy(*keys, "article").agg(
        F.max("chars"), F.max("link_chars"), F.min("hash"), F.max("hash")
    )
    deduped = deduped.toDF(*keys, "article", "chars", "link_chars", "least", "greatest")
    slot_aggs = (
        count("*"),
        F.sum("chars"),
        F.sum("link_chars"),
        F.min("least"),
        F.max("greatest"),
    )
    article_aggs = (count("*"), array(F.min("article"), F.max("article")))
    stats = struct(
        *(
            agg.alias(name)
            for name, agg in zip(
                SlotStats._fields, slot_aggs + article_aggs, strict=True
            )
        )
    )
    return deduped.groupBy(*keys).agg(stats.alias("evidence"))


def _parse_page_shape(host: str, html: str) -> tuple[int, str, Term, list[Block]]:
    """Return the hash of the page's host and shape, the shape's outline, and the page's expression and blocks."""
    root, blocks = parse_page(html)
    expression = build_page_expression(root)
    outline = json.dumps(expression.outline(), separators=(",", ":"))
    return _hash(f"{host} {outline}"), outline, expression, blocks


def _extract_slot_rows(host: str, html: str) -> Iterator[tuple]:
    shape, outline, expression, blocks = _parse_page_shape(host, html)
    slots, slot_stats = expression.slots(), []
    for slot in slots:
        texts, link_chars = zip(*(blocks[block_id] for block_id in slot.fillers))
        digest = _hash("\n".join(texts))
        slot_stats.append(
            SlotStats(1, sum(map(len, texts)), sum(link_chars), digest, digest)
        )
    content_ids = sorted(
        block_id
        for i in find_content_slots(expression, slot_stats)
        for block_id in slots[i].fillers
    )
    article_hash = _hash("\n".join(blocks[block_id].text for block_id in content_ids))
    for i, stats in enumerate(slot_stats):
        yield host, shape, i, (
            None if i else outline
        ), article_hash, stats.chars, stats.link_chars, stats.least_hash


def _assign_blocks_to_slots(
    page_id: int | None, url: str | None, host: str, html: str
) -> list[tuple]:
    shape, _, expression, blocks = _parse_page_shape(host, html)
    assignments = sorted(
        (block_id, i)
        for i, slot in enumerate(expression.slots())
        for block_id in slot.fillers
    )
    return [
        (
            page_id,
            url,
            shape,
            [block.text for block in blocks],
            [i for _, i in assignments],
        )
    ]


def _align_shapes(slots: pa.Table) -> pa.Table:
    """Return one partition's wrapper, its merged statistics, and the mapping from shape slots to wrapper slots."""
    rows = slots.to_pylist()
    slot_stats = {
        (row["shape"], row["slot"]): SlotStats(**row["evidence"]) for row in rows
    }
    shapes = {
        row["shape"]: from_outline(json.loads(row["outline"]), row["shape"])
        for row in rows
        if row["outline"]
    }
    page_counts = {shape: slot_stats[shape, 0].pages for shape in shapes}
    wrapper = merge(shapes, page_counts)
    merged_stats = []
    alignment = defaultdict(dict)
    for wrapper_slot_id, slot in enumerate(wrapper.slots()):
        merged_stats.append(merge_slot_stats(slot_stats[key] for key in slot.fillers))
        for shape, shape_slot_id in slot.fillers:
            alignment[shape][shape_slot_id] = wrapper_slot_id
    summary = pickle.dumps((wrapper.outline(), sum(page_counts.values()), merged_stats))
    return pa.Table.from_pylist(
        [rows[0] | {"summary": summary, "alignment": pickle.dumps(alignment)}],
        _PARTS_SCHEMA,
    )


def _merge_parts(parts: pa.Table) -> pa.Table:
    """Merge a host's partial wrappers and return each partition's layout within the merged wrapper."""
    rows = parts.sort_by("part").to_pylist()
    wrappers = {}
    page_counts = {}
    slot_stats = {}
    for row in rows:
        part = row["part"]
        outline, page_counts[part], merged_stats = pickle.loads(row["summary"])
        wrappers[part] = from_outline(outline, part)
        slot_stats |= {(part, i): stats for i, stats in enumerate(merged_stats)}
    wrapper = merge(wrappers, page_counts)
    layouts = build_layouts(wrapper, slot_stats)
    rows[0]["wrapper"] = str(wrapper)
    return pa.Table.from_pylist(
        [row | {"layout": pickle.dumps(layouts[row["part"]])} for row in rows],
        _LAYOUTS_SCHEMA,
    )


def _select_slots_per_shape(
    host: str, alignment: bytes, layout: bytes, wrapper: str | None
) -> Iterator[tuple]:
    part_layout = pickle.loads(layout)
    for i, (shape, slot_mapping) in enumerate(sorted(pickle.loads(alignment).items())):
        yield host, shape, select_article_slots(part_layout, slot_mapping), (
            None if i else wrapper
        )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)
