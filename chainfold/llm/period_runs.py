"""Periodic runs: stretches of a text that go on repeating the same few words.

A run with period q is a stretch whose words equal those q places on. So the text from its start and the text
from q words later share a beginning that can be extended neither to the left nor to the right: a
maximal pair. All of them are found in the tree of common beginnings of the sorted suffixes, from the
leaves up. Where branches meet, their positions are merged in text order, and a pair is maximal
if its left words differ. In a run no other occurrence lies between the two, so only neighbours are looked at.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfold.llm.texts import map_rows, split_words

#: A run has at least so many words, and its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Shortest common beginning of the two ends of a run: its length less one period.
SHARED = min(max(LEAST_WORDS, LEAST_TIMES * q) - q for q in range(1, LEAST_WORDS))

Run = tuple[int, int, int]


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4 ... words, until all differ.

    The last word must be unique, and so must a word after every text if there are several. Only suffixes
    that are still equal to another are sorted on.
    """
    _, inverse, sizes = np.unique(words, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[inverse]
    ranks, width, equal = [rank], 1, np.flatnonzero(sizes[inverse] > 1)
    while len(equal):
        key = rank[equal] * len(words) + rank[equal + width]
        order = np.argsort(key)
        equal, key = equal[order], key[order]
        groups = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(groups, len(key)))
        old = rank[equal[groups]]
        # A group's rank is that of the group it was part of, plus what lies before it there.
        first = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), groups, 0))
        rank = rank.copy()
        rank[equal] = np.repeat(old + groups - first, sizes)
        ranks.append(rank)
        equal, width = equal[np.repeat(sizes > 1, sizes)], 2 * width
    return ranks


def shared_beginnings(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that the suffixes at ``a`` and ``b`` have in common at their beginning."""
    a, b, shared = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        shared, a, b = shared + step, a + step, b + step
    return shared


def maximal_pairs(places: list[int], shared: list[int], left: list[int]) -> dict[tuple[int, int], int]:
    """Smallest period by start and length of all runs, given sorted suffixes.

    ``shared`` holds what each suffix has in common with the one before it, ``left`` the word left of each place of the
    text. Branches of the tree are lists of places in reverse text order: later suffixes of a run
    sort first, so new places mostly go to the end.
    """
    found: dict[tuple[int, int], int] = {}

    def joined(one: list[int], other: list[int], depth: int) -> list[int]:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for x in few:
            at = bisect_left(many, x)
            for y in many[max(at - 1, 0) : at + 1]:
                period = abs(x - y)
                length = depth + period
                if length >= LEAST_TIMES * period and length >= LEAST_WORDS and left[-x] != left[-y]:
                    run = (min(-x, -y), length)
                    found[run] = min(period, found.get(run, period))
        if len(few) > 8:
            many += few
            many.sort()
        else:
            for x in few:
                insort(many, x)
        return many

    branches: list[tuple[int, list[int]]] = []
    last = [-places[0]]
    for place, depth in zip([*places[1:], 0], [*shared[1:], 0], strict=True):
        # ``last`` is complete. It joins every branch that doesn't reach on to the new place.
        while branches and branches[-1][0] >= depth:
            upper, others = branches.pop()
            last = joined(others, last, upper)
            if upper == depth:
                break
        if depth >= SHARED:
            branches.append((depth, last))
        last = [-place]
    return found


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs (start, length, period) of each text, given as words, in order of start and period."""
    numbered, starts, used = [], [], 0
    for words in texts:
        # Numbers are unique to the text, and one more ends it, so nothing is shared between texts.
        numbers = dict(zip(set(words), range(used, used + len(words)), strict=False))
        starts.append(starts[-1] + len(numbered[-1]) if starts else 0)
        used += len(numbers) + 1
        numbered.append([*map(numbers.__getitem__, words), used - 1])
    runs: list[list[Run]] = [[] for _ in texts]
    if not texts:
        return runs
    words = np.concatenate([np.array(x, np.int64) for x in numbered])
    ranks = suffix_ranks(words)
    order = np.argsort(ranks[-1])
    if len(ranks) > 2:
        # Suffixes that share less than four words with any other are in no pair.
        near = ranks[2][order]
        alone = np.append(True, near[1:] != near[:-1]) & np.append(near[1:] != near[:-1], True)
        order = order[~alone]
        if len(order):
            shared = np.append(0, shared_beginnings(ranks, order[:-1], order[1:]))
            pairs = maximal_pairs(order.tolist(), shared.tolist(), np.roll(words, 1).tolist())
            owners = np.searchsorted(starts, [start for start, _ in pairs], "right") - 1
            for text, ((start, length), period) in zip(owners.tolist(), pairs.items(), strict=True):
                runs[text].append((start - starts[text], length, period))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words less those that a run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [word for word, times in zip(words, change.cumsum().tolist(), strict=False) if not times]


FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """All runs of every whole text, and the text with each run cut down to its first period.

    Words are ``[^\\x20\\x09-\\x0D]+``. A run is a stretch of words with smallest period q that has at least six
    words and four periods, and that no neighbouring word extends. Returns doc_id, runs (start, length and period, in
    words) and collapsed (the words that stay, joined by a space). Null and empty texts have no runs and an
    empty result. Repeated rows are all returned; columns other than doc_id and text are ignored.
    """

    def rows(columns: dict[str, list]) -> dict[str, list]:
        texts = [split_words(text) for text in columns["text"]]
        runs = find_runs(texts)
        return {
            "doc_id": columns["doc_id"],
            "runs": [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs],
            "collapsed": [b" ".join(without_repeats(*x)).decode() for x in zip(texts, runs, strict=True)],
        }

    return map_rows(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")), rows, FOUND)
