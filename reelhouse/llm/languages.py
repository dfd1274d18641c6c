"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1-, 2- and 3-grams. Each language
is clustered into a few centroids so that different scripts and registers can be modelled separately. The centroid
with the highest cosine similarity determines the language, and texts unusually far from it are flagged as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    isnotnull,
    lit,
    make_valid_utf8,
    percentile,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from reelhouse.llm.characters import code_points
from reelhouse.llm.columns import document_id, text_or_empty
from reelhouse.llm.tasks import Columns, map_partitions, map_rows

UNDETERMINED = "und"
DIMENSIONS = 1 << 16
# Limit the size of the broadcast model; this many centroids take 256 MB.
MAX_CENTROIDS = 1024

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_CHARS = 1 << 20
_DISTANCE_BINS = 1000

type Sparse = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one ``centroids`` column per ``labels`` entry and per-language rejection ``radii``."""

    idf: np.ndarray
    centroids: np.ndarray
    labels: list[str]
    radii: dict[str, float] = field(default_factory=dict)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the language, the cosine similarity to the nearest centroid, and whether the text is rejected."""
        if not self.labels or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        grams, weights = _tfidf_vector(text, self.idf)
        similarities = weights @ self.centroids.take(grams, axis=0)
        language = self.labels[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        return language, score, 1 - score > self.radii.get(language, 1.0)


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    coverage: float = 0.99,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Centroids are fitted on up to ``sample_per_language``
    distinct texts per language, sampled by hash. A language's rejection radius is the ``coverage`` quantile of
    the distances of all its correctly classified texts. If there are no usable rows, the model always predicts
    ``UNDETERMINED``.
    """
    examples = labelled.select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    examples = examples.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    sizes = (
        examples.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_CENTROIDS + 1)
    )
    if len(sizes) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"a model has room for {MAX_CENTROIDS} centroids; use fewer per language"
        )
    if not sizes:
        return LanguageModel(
            np.ones(DIMENSIONS, np.float32), np.zeros((DIMENSIONS, 0), np.float32), []
        )

    idf = _compute_idf(examples)
    clusters = _fit_centroids(
        examples, dict(sizes), idf, centroids_per_language, sample_per_language
    )
    centroids = np.stack(
        [np.frombuffer(centroid, np.float32) for _, centroid in clusters], axis=1
    )
    model = LanguageModel(idf, centroids, [language for language, _ in clusters])
    return replace(model, radii=_compute_rejection_radii(examples, model, coverage))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` for each input row.

    Predictions use only the text, without truncation. Null texts and texts without letters are rejected as ``und``
    with score 0. All other texts keep their nearest language even if rejected, with ties broken alphabetically.
    Rows with null ids and duplicate rows are preserved, and empty input yields empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select(
        document_id(), make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_rows(
        texts,
        lambda doc_id, text: [(doc_id, *broadcast_model.value.predict(text))],
        schema,
    )


def _count_ngrams(text: str) -> Sparse:
    """Return the text's distinct hashed n-grams and their counts. Non-letters are treated as spaces."""
    padded = f" {text.lower()} "
    block_counts = []
    for start in range(0, len(padded), _BLOCK_CHARS):
        codes = code_points(padded[start : start + _BLOCK_CHARS + 2], "LM")
        unigrams = codes * _HASH_MULTIPLIER
        bigrams = (unigrams[:-1] + codes[1:]) * _HASH_MULTIPLIER
        trigrams = (bigrams[:-1] + codes[2:]) * _HASH_MULTIPLIER
        hashes = np.concatenate(
            [unigrams[:_BLOCK_CHARS], bigrams[:_BLOCK_CHARS], trigrams]
        )
        block_counts.append(np.unique(hashes >> 16, return_counts=True))
    if len(block_counts) == 1:
        return block_counts[0]
    totals = np.bincount(*map(np.concatenate, zip(*block_counts)))
    return np.flatnonzero(totals), totals[totals > 0]


def _tfidf_vector(text: str, idf: np.ndarray) -> Sparse:
    grams, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(grams)
    return grams, weights / np.linalg.norm(weights)


def _compute_idf(examples: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The last element holds the total document count.
        doc_freqs = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for text in batch["text"].to_pylist():
                doc_freqs[_count_ngrams(text)[0]] += 1
        yield [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]]

    partial_counts = map_partitions(
        examples.select("text"), count_doc_freqs, "gram long, holders long"
    )
    grams, sums = partial_counts.groupBy("gram").sum("holders").toArrow().columns
    totals = np.bincount(grams.to_numpy(), sums.to_numpy())
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _fit_centroids(
    examples: DataFrame,
    sizes: dict[str, int],
    idf: np.ndarray,
    k: int,
    sample_size: int,
) -> list[tuple[str, bytes]]:
    """Fit up to ``k`` centroids per language and return (language, centroid) pairs in a deterministic order."""

    def vectorise(language: str, text: str, sample_key: int) -> list[tuple]:
        grams, weights = _tfidf_vector(text, idf)
        return [
            (language, sample_key, grams.astype(np.uint16).tobytes(), weights.tobytes())
        ]

    def cluster(sample: pa.Table) -> pa.Table:
        rows = sample.sort_by("place").to_pylist()
        vectors = [
            (
                np.frombuffer(r["grams"], np.uint16),
                np.frombuffer(r["weights"], np.float32),
            )
            for r in rows
        ]
        centroids = [centroid.tobytes() for centroid in _spherical_k_means(vectors, k)]
        return pa.table(
            {"lang": [rows[0]["lang"]] * len(centroids), "centroid": centroids}
        )

    fractions = create_map(
        *(
            lit(x)
            for lang, size in sizes.items()
            for x in (lang, 1.2 * sample_size / size)
        )
    )
    candidates = examples.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    candidates = candidates.where(col("draw") / 2.0**63 < fractions[col("lang")])
    vectors = map_rows(
        candidates, vectorise, "lang string, draw long, grams binary, weights binary"
    ).distinct()
    ranked = vectors.withColumn(
        "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = ranked.where(col("place") <= sample_size)
    return sorted(
        map(
            tuple,
            sample.groupBy("lang")
            .applyInArrow(cluster, "lang string, centroid binary")
            .collect(),
        )
    )


def _spherical_k_means(vectors: list[Sparse], k: int, tol: float = 1e-4) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids, stopping when mean cosine similarity improves by less than ``tol``."""
    assignments = list(enumerate(vectors[:k]))
    objective = 0.0
    while True:
        sums = np.zeros((k, DIMENSIONS), np.float32)
        for cluster, (grams, weights) in assignments:
            sums[cluster][grams] += weights
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums[norms > 0] / norms[norms > 0, None]
        similarities = np.array(
            [centroids.take(grams, axis=1) @ weights for grams, weights in vectors]
        )
        prev_objective = objective
        objective = similarities.max(axis=1).mean()
        if objective - prev_objective < tol:
            return centroids
        assignments = list(zip(similarities.argmax(axis=1), vectors))


def _compute_rejection_radii(
    examples: DataFrame, model: LanguageModel, coverage: float
) -> dict[str, float]:
    """Return each language's ``coverage`` quantile of cosine distance over its correctly classified texts.

    Distances are rounded up into 1,000 bins so that the exact percentile only needs a count per bin.
    """
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def bin_distance(language: str, text: str) -> list[tuple]:
        predicted, score, _ = broadcast_model.value.predict(text)
        return (
            [(language, int((1 - score) * _DISTANCE_BINS) + 1)]
            if predicted == language
            else []
        )

    distances = map_rows(examples, bin_distance, "lang string, steps int")
    return dict(
        distances.groupBy("lang")
        .agg(percentile("steps", coverage) / _DISTANCE_BINS)
        .collect()
    )
