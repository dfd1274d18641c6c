"""Jobs that run the corpus operators on a data directory with ``documents``, ``pages`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from reelhouse.llm.columns import evaluate_once
from reelhouse.llm.decontamination import find_contamination
from reelhouse.llm.extraction import extract_articles
from reelhouse.llm.insults import INSULTS, learn_insults
from reelhouse.llm.languages import fit_language_model, identify_languages
from reelhouse.llm.license_templates import LICENSE_NAMES
from reelhouse.llm.licenses import license_spans
from reelhouse.llm.packing import pack_pieces
from reelhouse.llm.quality import MINIMAL, apply_policy, build_quality_metrics
from reelhouse.llm.repeats import remove_repeated_passages
from reelhouse.llm.secret_scan import find_secrets
from reelhouse.llm.simhash import near_duplicate_groups
from reelhouse.llm.tokens import tokenize_into_chunks, resolve_tokenizer_uri
from reelhouse.sources.files import Location

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's explicit license mentions (the baseline), all its license labels and its best score."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    name_spans = F.filter("spans", lambda span: span.template < len(LICENSE_NAMES))
    return license_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_spans).cast("long").alias("n_base"),
        array_min(name_spans["first_word"]).cast("long").alias("first_word"),
        array_max(name_spans["first_word"]).cast("long").alias("last_word"),
        format_labels(name_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, marked ``held_out``, are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page and add its length."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    articles = articles.withColumn("text", evaluate_once(col("text")))
    return articles.withColumn("n_chars", length("text").cast("long"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list matches as comma-separated ``item:start:end:distance``."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
        _format_struct_array(
            col("matches"), "item_id", "start", "end", "distance"
        ).alias("matches"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 400-byte passages, with a digest of the remaining bytes."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics with the standard policy applied. ``base_failed`` flags minimal policy failures."""
    documents = read_table(spark, data_dir, "documents")
    evaluated = apply_policy(
        build_quality_metrics(documents, corpus_insults(documents, data_dir))
    )
    evaluated = evaluated.withColumn(
        "base_failed", ~MINIMAL.accepts(col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def corpus_insults(documents: DataFrame, data_dir: str) -> list[str]:
    """Return the built-in insults, plus those learned from the ``labels`` table if it exists."""
    spark = documents.sparkSession
    if not Location(spark, f"{data_dir}/labels.parquet").exists():
        return list(INSULTS)
    return [*INSULTS, *learn_insults(documents, read_table(spark, data_dir, "labels"))]


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the known-pattern matches (the baseline)."""
    known_kinds = ("assign", "access", "hex")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(
            _format_struct_array(filter_by_kind(*known_kinds), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_struct_array(col("spans"), "kind", "start", "end").alias("spans"),
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    tokenizer_uri = resolve_tokenizer_uri(TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_chunks(
        documents, tokenizer_uri, SEQUENCE_TOKENS, END_OF_DOCUMENT, word_by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _format_struct_array(items: Column, *fields: str) -> Column:
    return array_join(
        transform(items, lambda item: concat_ws(":", *(item[name] for name in fields))),
        ",",
    )
