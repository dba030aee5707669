"""Counts that describe a text's form, and the ratios that quality models read."""

from __future__ import annotations

from collections import Counter
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfold.llm.texts import map_rows, split_words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_exclaims", "n_stutters")


def count_repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words which the text holds twice or more."""
    windows = list(zip(*(words[k:] for k in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    total = end = 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            total += at + WINDOW - max(at, end)
            end = at + WINDOW
    return total


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all are 0 for a null or empty one."""
    if not text:
        return (0,) * len(COUNTS)
    words = split_words(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        count_repeated_words(words),
        len(lines),
        len(text.encode().translate(None, NOT_UPPER)),
        text.count("!"),
        sum(map(eq, words, words[1:])),
    )


def counts_of(texts: list[str | None]) -> dict[str, list]:
    """The ``COUNTS`` of every text."""
    return dict(zip(COUNTS, zip(*map(count_text, texts), strict=True), strict=True))


COUNTED = pa.schema([(name, pa.int64()) for name in COUNTS])


def with_counts(documents: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns (BIGINT) of ``documents`` and the ``COUNTS`` of every whole text."""
    schema = pa.schema([*((name, pa.int64()) for name in keep), *COUNTED])

    def rows(columns: dict[str, list]) -> dict[str, list]:
        return {name: columns[name] for name in keep} | counts_of(columns["text"])

    picked = documents.select(*(F.col(name).cast("bigint").alias(name) for name in keep), F.col("text").cast("string").alias("text"))
    return map_rows(picked, rows, schema)


def ratios(source: str = "") -> dict[str, Column]:
    """Ratios of the counts, each from 0 to 1, so that one odd text can't dominate a model.

    ``source`` comes before the counts' names: empty for columns, ``name.`` for the fields of a struct.
    """

    def share(part: str, whole: str) -> Column:
        return F.least(F.col(source + part) / F.greatest(F.col(source + whole), F.lit(1)), F.lit(1.0))

    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "exclaims_per_word": share("n_exclaims", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
        "stutter_share": share("n_stutters", "n_words"),
    }
