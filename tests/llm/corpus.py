"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import tracemalloc
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialframe.operators.staging import create_literal_df

SYLLABLES_BY_LANGUAGE = {
    "north": ["sk", "ja", "orn", "vik", "hei", "dal", "rud", "by", "ström", "el"],
    "south": ["ta", "lo", "mi", "ena", "cho", "ría", "zu", "pa", "gui", "no"],
    "east": ["жи", "ва", "ско", "ны", "про", "ле", "да", "ход", "ми", "ту"],
}


def prose(rng: random.Random, words: int, language: str = "north") -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""

    def generate_word() -> str:
        return "".join(
            rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(1, 4))
        )

    return (
        "".join(
            generate_word() + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0]
            for _ in range(words - 1)
        )
        + generate_word()
        + "."
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(999)}"
        ] * rng.randint(len(words) == 1, 1)
    return " ".join(words)


def make_edge_case_rows(
    long_text_words: int = 20_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows covering null and duplicate ids, duplicate rows, and null, empty, blank, unusual and long texts."""
    rng = random.Random(0)
    duplicate_row = (9005, prose(rng, 90))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "\x00 é 🙂 İ\x1c<|endoftext|> ΟΔΟΣ x it's",
    ]
    extra_rows = [
        (None, prose(rng, 60)),
        (None, None),
        (9005, prose(rng, 70)),
        (9006, prose(rng, long_text_words)),
    ]
    return [*enumerate(texts, start=9000), duplicate_row, duplicate_row, *extra_rows]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    extra_schema: str = "",
    clashing: Sequence[str] = (),
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the columns in ``extra_schema``.

    Each name in ``clashing`` adds a dummy column for testing column name collisions.
    """
    df = create_literal_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return df.withColumns({name: F.lit("clash") for name in clashing})


def measure_memory(func: Callable[[], object]) -> tuple[int, int]:
    """Run ``func`` and return the bytes still allocated (including Arrow) and the peak Python and NumPy usage."""
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        func()
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return retained_bytes + pa.total_allocated_bytes() - arrow_baseline, peak_bytes
