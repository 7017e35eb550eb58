"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dialframe.llm.tasks import with_computed_columns, text_or_empty
from dialframe.llm.words import Words

ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 500_000
_CACHED_WORD_CHARS = 32
_WORDS_PER_CALL = 2000
_ENCODED_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _Encoder:
    """Per-worker tokenizer that caches the token ids of the first ``_CACHED_WORDS`` short words it encodes.

    Workers are reused by other jobs, so the cache is stored in Arrow arrays rather than as Python objects.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.RecordBatch.from_pylist([], _ENCODED_SCHEMA)

    def by_text(self, texts: pa.Array) -> list[np.ndarray]:
        encode = self._tokenizer.encode
        return [
            np.array(encode(text, add_special_tokens=False).ids, ID_TYPE)
            for text in texts.to_pylist()
        ]

    def by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        vocab_indexes = pc.index_in(
            self._known["word"], words.vocabulary.cast(pa.string())
        )
        cache_hits = vocab_indexes.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words.vocabulary)), cache_hits)
        chunks = (
            cache_misses[start : start + _WORDS_PER_CALL]
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        new_batches = [
            self._learn(words.vocabulary.take(indexes).to_pylist())
            for indexes in chunks
        ]
        encoded = pa.concat_batches(
            [self._known.filter(vocab_indexes.is_valid()), *new_batches]
        )
        self._remember(encoded[len(cache_hits) :])
        ids = encoded["ids"].take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))[words.ids]
        )
        return np.split(
            ids.flatten().to_numpy().astype(ID_TYPE),
            ids.offsets.to_numpy()[words.bounds[1:-1]],
        )

    def _learn(self, words: list[str]) -> pa.RecordBatch:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.record_batch(
            [
                words,
                pa.ListArray.from_arrays(bounds, pa.array(encoding.ids, pa.uint32())),
            ],
            _ENCODED_SCHEMA,
        )

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        if len(new_entries) and (free_slots := _CACHED_WORDS - len(self._known)):
            cacheable = new_entries.filter(
                pc.less_equal(pc.utf8_length(new_entries["word"]), _CACHED_WORD_CHARS)
            )
            self._known = pa.concat_batches([self._known, cacheable[:free_slots]])


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_id: int, by_word: bool = False
) -> DataFrame:
    """Add an ``ids`` column: the text's token ids followed by ``eos_id``, as little-endian unsigned 32-bit integers.

    A null or empty text yields only ``eos_id``. The tokenizer file is read on the driver and broadcast to executors.
    Set ``by_word`` for a tokenizer that splits on whitespace and discards it: each distinct word is then encoded once,
    which is much faster.
    """
    tokenizer_json = json.dumps(json.loads(Path(tokenizer_path).read_bytes()))
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    return with_computed_columns(
        docs,
        lambda texts: _encode(texts, broadcast_json.value, eos_bytes, by_word),
        "ids binary",
        text_or_empty(),
    )


def _encode(
    texts: pa.Array, tokenizer_json: str, eos_bytes: bytes, by_word: bool
) -> dict:
    encoder = _get_encoder(tokenizer_json)
    return {
        "ids": [
            ids.tobytes() + eos_bytes
            for ids in (encoder.by_word if by_word else encoder.by_text)(texts)
        ]
    }
