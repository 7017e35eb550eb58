"""Language identification by compression.

Each language gets a Zstandard raw-content dictionary: excerpts of texts known to be in that language. A text is
compressed once with each dictionary, and the language with the smallest output is predicted. If the runner-up is nearly
as small, the text is mixed, too short or in another language, and it is rejected.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialframe.errors import DataError
from dialframe.llm.tasks import with_computed_columns, text_or_empty
from dialframe.operators.staging import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Compress blocks independently, or a long text would match against itself instead of the dictionary.
_BLOCK_BYTES = 1024
# Zstandard stores a block raw if the savings are small, so short texts would tie. This padding forces compression.
_PADDING = bytes(32)
_IGNORED_CHARS = (string.digits + string.punctuation.replace("'", "")).encode()
_MARGIN_AT_HALF_SCORE = 0.05


def _normalise(texts: pa.Array) -> list[bytes]:
    """Lower-case the texts, collapse whitespace, and remove ASCII digits and punctuation other than apostrophes."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" ".join([b"", *text.translate(None, _IGNORED_CHARS).split(), b""])
        for text in lowered
    ]


def fit_dictionaries(
    labelled_docs: DataFrame, sample_rows: int = 1000, excerpt_chars: int = 200
) -> dict[str, bytes]:
    """Build a dictionary for each non-null ``lang`` from ``text``.

    The sample is bounded: per language, an excerpt of ``excerpt_chars`` from each of ``sample_rows`` distinct texts.
    Texts and offsets are chosen by a hash of the text, so duplicate rows count once and the result is deterministic.
    """
    valid_docs = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    valid_docs = valid_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise DataError(f"The labels name more than {MAX_LANGUAGES} languages")

    # Take longer excerpts for languages with few texts, since a larger dictionary compresses any text better.
    quotas = [
        (lang, 2 * sample_rows / count, excerpt_chars * max(sample_rows // count, 1))
        for lang, count in lang_counts
    ]
    quotas = create_literal_df(
        labelled_docs.sparkSession, quotas, "lang string, share double, chars int"
    )
    sampled_docs = valid_docs.join(F.broadcast(quotas), "lang").filter(
        F.col("draw") / 2.0**63 < F.col("share")
    )
    start = 1 + F.col("draw") % F.greatest(
        F.length("text") - F.col("chars") + 1, F.lit(1)
    )
    excerpts = sampled_docs.select(
        "lang", "draw", F.substr("text", start.cast("int"), "chars").alias("excerpt")
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "excerpt")
    )
    sample = (
        excerpts.withColumn("place", row_number)
        .filter(F.col("place") <= sample_rows)
        .toArrow()
        .sort_by("place")
    )
    return {
        lang: b"".join(_normalise(sample.filter(pc.field("lang") == lang)["excerpt"]))
        for lang, _ in sorted(lang_counts)
    }


@lru_cache(maxsize=MAX_LANGUAGES)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_DFAST,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=1,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def compressed_sizes(texts: pa.Array, dictionaries: Mapping[str, bytes]) -> np.ndarray:
    """Return the total compressed size in bytes of each text (row) with each dictionary (column)."""
    blocks = [
        [
            text[start : start + _BLOCK_BYTES] + _PADDING
            for start in range(0, len(text), _BLOCK_BYTES)
        ]
        for text in _normalise(texts)
    ]
    compressors = [_compressor(content).compress for content in dictionaries.values()]
    return np.array(
        [
            [sum(map(len, map(compress, text))) for text in blocks]
            for compress in compressors
        ]
    ).T


def _classify(
    texts: pa.Array, dictionaries: Mapping[str, bytes], min_margin: float
) -> dict:
    has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    best_indices = np.zeros(len(texts), int)
    margins = np.full(len(texts), float(bool(dictionaries)))
    is_ambiguous = np.zeros(len(texts), bool)
    if len(dictionaries) > 1:
        sizes = compressed_sizes(texts, dictionaries)
        smallest, second_smallest = np.sort(sizes, axis=1)[:, :2].T
        best_indices = sizes.argmin(axis=1)
        margins = (second_smallest - smallest) / second_smallest
        is_ambiguous = margins < min_margin
    margins = np.where(has_letters, margins, 0.0)
    languages = np.array(list(dictionaries) or [UNDETERMINED], object)
    return {
        "lang_pred": np.where(has_letters, languages[best_indices], UNDETERMINED),
        "score": 1 - 0.5 ** (margins / _MARGIN_AT_HALF_SCORE),
        "margin": margins,
        "rejected": is_ambiguous | ~has_letters,
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``margin`` and ``rejected``, from the text alone and without a shuffle.

    The margin is the best language's size reduction relative to the runner-up, and the score rises with it from 0 to 1.
    A text below ``min_margin`` is rejected but still gets a prediction; ties go to the first language by name.
    A null text or one without letters is ``und`` and rejected. With one dictionary, all other texts get that language.
    With no dictionaries they are ``und`` with score 0, and are not rejected, as there is nothing to compare.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    return with_computed_columns(
        docs,
        lambda texts: _classify(texts, broadcast_dictionaries.value, min_margin),
        "lang_pred string, score double, margin double, rejected boolean",
        text_or_empty(),
    )
