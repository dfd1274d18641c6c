"""Tokenize documents into chunks of token ids that fit a training sequence."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from reelhouse.llm.columns import document_id, text_or_empty
from reelhouse.llm.tasks import Columns, map_partitions, iter_batch_rows
from reelhouse.sources.files import Location

ID_BYTES = 4

# Limit the word cache to about 120 MB per Python worker.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 32

# A plain word is a sequence of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]++)([{_PUNCTUATION}]*+)")


def resolve_tokenizer_uri(name: str, folder: str | None = None) -> str:
    """Return the URI of a tokenizer in a local folder, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return f"file://{os.path.abspath(folder)}/{name}"


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_uri: str,
    max_tokens: int,
    eos_token_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split the ids into chunks of at most ``max_tokens``.

    Each output row has ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` packed
    as little-endian uint32. ``word_by_word`` caches ids per word, giving the same result several times faster.
    It is only valid for tokenizers that discard whitespace and tokenize each word independently.

    Null or empty text yields only the EOS token, and long texts are not truncated. Rows with null ids and
    duplicate rows each produce their own chunks. Other columns are ignored, and empty input yields empty output.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        Location(spark, tokenizer_uri).read_text()
    )

    def iter_chunks(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for chunk_index, start in enumerate(range(0, len(ids) // ID_BYTES, max_tokens)):
            chunk = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
            yield doc_id, chunk_index, start, len(chunk) // ID_BYTES, chunk

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = _get_encoder(definition.value)
        eos = struct.pack("<I", eos_token_id)
        encode = encoder.word_by_word if word_by_word else encoder.whole
        for batch in batches:
            yield list(
                zip(
                    *(
                        row
                        for doc_id, text in iter_batch_rows(batch)
                        for row in iter_chunks(doc_id, encode(text) + eos)
                    )
                )
            )

    texts = documents.select(
        document_id(), make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    )
    return map_partitions(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _CachingEncoder(dict[bytes, bytes]):
    """A tokenizer that caches packed token ids per word. Entries are never evicted, as common words appear early."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = _build_normalization_table(self._tokenizer)

    def whole(self, text: bytes) -> bytes:
        word_match = self._spelling and _PLAIN_WORD.fullmatch(text.decode())
        if not word_match:
            ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        elif word_match[2]:
            return self[word_match[1].encode()] + self[word_match[2].encode()]
        else:
            ids = [
                token.id
                for token in self._model.tokenize(
                    word_match[1].translate(self._spelling)
                )
            ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        ids = self.whole(word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each letter to its normalized form, so plain words can skip the costly normalizer and pre-tokenizer.

    Return None unless those steps keep consecutive letters together and split off trailing punctuation.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return None
    if any(
        set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
    ):
        return None

    def pre_tokenize(text: str) -> list[str]:
        return [
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
        ]

    table = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    probes = (
        (word, suffix)
        for word in (_LETTERS, _LETTERS[::-1])
        for suffix in ("", _PUNCTUATION, *_PUNCTUATION)
    )
    is_valid = all(
        pre_tokenize(word + suffix) == [word.translate(table), *pre_tokenize(suffix)]
        for word, suffix in probes
    )
    return table if is_valid else None


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return the Python worker's shared encoder, so its cache is reused across tasks."""
    return _CachingEncoder(definition)
