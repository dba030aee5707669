"""Language-model scores from a probabilistic suffix tree over the bytes of a corpus.

A state of the tree is a context of up to five bytes that is frequent enough and whose next byte is
distributed clearly unlike that of the next shorter context. A text is scored byte by byte, each
from the longest state that its past ends with. Beside it stands a plain score from the
counts of whole words, as a baseline.

A state has at least a fixed share of all bytes, and a word that is sent to every task a fixed share of all
words, so both tables have a largest size whatever the corpus. Rarer words are counted just as well; they
are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.llm.texts import fold, map_batches, map_rows, read_table
from chainfold.session import output_root

#: Bytes of the longest context.
CONTEXT = 5
END = b"\n"
#: Kinds of counted keys: words, contexts by length, and contexts with their next byte by length.
WORD, PAST, NEXT = 0, 1, 8


def tokens_of(text: str | None) -> list[bytes]:
    """Words ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased, then the end of the text."""
    return [*(text or "").encode().lower().split(), END]


def windows(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts below the five before it, as one number, and the text it is in."""
    parts = [END * CONTEXT + b" ".join(tokens[:-1]) + END for tokens in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(part) for part in parts])
    starts = np.cumsum(sizes) - sizes
    codes = np.zeros(max(len(data) - CONTEXT, 0), np.int64)
    for k in range(CONTEXT + 1):
        codes = codes << 8 | data[k : k + len(codes)]
    inside = np.ones(len(codes), bool)
    # Windows that end in the padding of the next text are none.
    inside[(starts[1:, None] - CONTEXT + np.arange(CONTEXT)).ravel()] = False
    return codes[inside], np.repeat(np.arange(len(parts)), sizes - CONTEXT)


class WordHasher:
    """64-bit hashes of words; remembers a bounded number."""

    def __init__(self, kept: int = 200_000) -> None:
        self.kept, self.known = kept, {}

    def __call__(self, tokens: list[bytes]) -> np.ndarray:
        new = set(tokens).difference(self.known)
        if len(self.known) + len(new) > self.kept:
            self.known, new = {}, set(tokens)
        for word in new:
            self.known[word] = xxhash.xxh3_64_intdigest(word) - 2**63
        return np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


@dataclass
class Tally:
    """Counts of keys; memory follows the distinct ones."""

    keys: list[np.ndarray] = field(default_factory=lambda: [np.empty(0, np.int64)])
    counts: list[np.ndarray] = field(default_factory=lambda: [np.empty(0, np.int64)])

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        if sum(map(len, self.keys[1:])) > len(self.keys[0]) + 500_000:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = summed(np.concatenate(self.keys), np.concatenate(self.counts))
        self.keys, self.counts = [keys], [counts]
        return keys, counts


COUNTED = pa.schema([("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64())])


def _counted(words: Tally, grams: Tally) -> Iterator[pa.RecordBatch]:
    """What a task has counted, with the shorter contexts that follow from the longest."""
    found = [(WORD, *words.total())]
    codes, counts = grams.total()
    for length in range(CONTEXT, -1, -1):
        codes, counts = summed(codes & ((1 << 8 * (length + 1)) - 1), counts)
        found += [(NEXT + length, codes, counts), (PAST + length, *summed(codes >> 8, counts))]
    for kind, keys, counts in found:
        for at in range(0, len(keys), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[part]), kind, np.int32)), pa.array(keys[part]), pa.array(counts[part])], schema=COUNTED)


def count_corpus(documents: DataFrame, most: int = 2_000_000, slice_size: int = 256) -> DataFrame:
    """Counts (kind, key, n) of all words, contexts and contexts with their next byte of all whole texts.

    Each task adds up what it reads, and hands on what it has whenever that passes ``most`` keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams, hashes = Tally(), Tally(), WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, slice_size):
                texts = [tokens_of(text) for text in batch.slice(at, slice_size).column("text").to_pylist()]
                words.add(np.concatenate([hashes(tokens) for tokens in texts]))
                grams.add(windows(texts)[0])
                if len(words.keys[0]) + len(grams.keys[0]) > most:
                    yield from _counted(words, grams)
                    words, grams = Tally(), Tally()
        yield from _counted(words, grams)

    found = map_batches(documents.select(F.col("text").cast("string").alias("text")), run, COUNTED)
    return found.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _place(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands, and whether it does."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


@dataclass
class Depth:
    """The states of one context length, and the next bytes that are frequent there."""

    contexts: np.ndarray
    others: np.ndarray  # log10 of the share that the shorter state deals out
    pairs: np.ndarray
    scores: np.ndarray  # log10 of the smoothed probability


@dataclass
class SuffixTree:
    """States by context length, shortest first."""

    depths: list[Depth] = field(default_factory=list)

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each window's last byte, from the longest state that the bytes before it end with."""
        total, left = np.zeros(len(codes)), np.arange(len(codes))
        for length in range(len(self.depths) - 1, -1, -1):
            depth, ends = self.depths[length], codes[left] & ((1 << 8 * (length + 1)) - 1)
            at, found = _place(depth.pairs, ends)
            total[left[found]] += depth.scores[at[found]]
            left, ends = left[~found], ends[~found]
            at, state = _place(depth.contexts, ends >> 8)
            total[left[state]] += depth.others[at[state]]
        total[left] -= np.log10(256)
        return total

    def grow(self, contexts: np.ndarray, seen: np.ndarray, pairs: np.ndarray, counts: np.ndarray, prior: float, least_gain: float) -> None:
        """Add the contexts of the next length that pass the divergence test.

        ``seen`` counts the contexts and ``counts`` the ``pairs`` of one and its next byte. What the pairs leave of a context,
        and ``prior`` more, is dealt out as the shorter state has it. A context becomes a state
        if its distribution makes the corpus more probable by a factor of e to the ``least_gain``.
        """
        at, known = _place(contexts, pairs >> 8)
        at, pairs, counts = at[known], pairs[known], counts[known]
        rest = seen - np.bincount(at, counts, len(contexts)) + prior
        shorter = 10 ** self.log_probability(pairs)
        probability = (counts + rest[at] * shorter) / (seen[at] + prior)
        gain = np.bincount(at, counts * np.log(probability / shorter), len(contexts)) + (rest - prior) * np.log(rest / (seen + prior))
        kept = (gain >= least_gain) | (len(self.depths) == 0)
        of_state = kept[at]
        self.depths.append(Depth(contexts[kept], np.log10(rest / (seen + prior))[kept], pairs[of_state], np.log10(probability[of_state])))


def _keys(counted: DataFrame, kind: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of one kind from ``least`` on, in order of the key."""
    table = counted.where((F.col("kind") == kind) & (F.col("n") >= least)).select("key", "n").toArrow()
    keys, counts = (table[name].to_numpy() for name in ("key", "n"))
    order = np.argsort(keys)
    return keys[order], counts[order]


def learn_tree(counted: DataFrame, least_share: float = 1e-7, prior: float = 4.0) -> SuffixTree:
    """Suffix tree of counted texts. A state, and a next byte kept with it, has at least ``least_share`` of all bytes.

    So no length has more than ``1 / least_share`` states, which is what the driver gathers at most.
    """
    size = counted.where(F.col("kind") == PAST).agg(F.sum("n")).first()[0] or 0
    tree, least = SuffixTree(), size * least_share
    for length in range(CONTEXT + 1):
        tree.grow(*_keys(counted, PAST + length, least), *_keys(counted, NEXT + length, least), prior, np.log(max(size, 1)))
    return tree


SCORED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("known", pa.int64()),
        ("part", pa.float64()),
        ("score", pa.float64()),
        ("rare", pa.list_(pa.struct([("key", pa.int64()), ("times", pa.int64())]))),
    ]
)


def score_texts(documents: DataFrame, training: DataFrame, least_share: float = 1e-7) -> DataFrame:
    """Log10 probabilities of every whole text under a model of the ``training`` texts.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens, base_score (from
    the counts of tokens, one added to each) and score (from the suffix tree over the bytes of the words, with one space
    between them). Null and empty texts are an end alone. Repeated rows are all returned; columns other than doc_id and
    text are ignored. Without training texts every token has the probability 1 and every byte 1 in 256.

    Words with at least ``least_share`` of all training tokens are sent to every task, ``1 / least_share`` at most.
    """
    spark = documents.sparkSession
    output_root(spark)  # makes sure a checkpoint directory exists
    counted = count_corpus(training).checkpoint()
    words = counted.where(F.col("kind") == WORD)
    size, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    shared = spark.sparkContext.broadcast((learn_tree(counted, least_share), *_keys(counted, WORD, size * least_share)))
    hashers: dict[str, WordHasher] = {}

    def rows(columns: dict[str, list]) -> dict[str, list]:
        tree, common, counts = shared.value
        hashes = hashers.setdefault("words", WordHasher())
        texts = [tokens_of(text) for text in columns["text"]]
        lengths = [len(tokens) for tokens in texts]
        owners, keys = np.repeat(np.arange(len(texts)), lengths), np.concatenate([hashes(tokens) for tokens in texts])
        at, found = _place(common, keys)
        logs = np.log10(counts[at[found]] + 1.0)
        rare: list[list[dict[str, int]]] = [[] for _ in texts]
        for (owner, key), times in zip(*map(np.ndarray.tolist, np.unique(np.stack((owners[~found], keys[~found]), 1), axis=0, return_counts=True)), strict=True):
            rare[owner].append({"key": key, "times": times})
        return {
            "doc_id": columns["doc_id"],
            "n_tokens": lengths,
            "known": np.bincount(owners[found], minlength=len(texts)),
            "part": np.bincount(owners[found], logs, len(texts)),
            "score": _sums(tree, *windows(texts), len(texts)),
            "rare": rare,
        }

    picked = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Rows are numbered once they are stored, so repeated ids stay apart.
    scored = map_rows(picked, rows, SCORED).checkpoint().withColumn("row", F.monotonically_increasing_id())
    met = scored.select("row", F.inline("rare")).join(words.where(F.col("n") < size * least_share), "key")
    more = met.groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rest"))

    def plus(first: str, second: str) -> Column:
        return F.col(first) + F.coalesce(second, F.lit(0))

    return scored.join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        plus("known", "more").alias("n_known"),
        F.lit(size).cast("bigint").alias("train_tokens"),
        (plus("part", "rest") - F.col("n_tokens") * float(np.log10(size + distinct + 1))).alias("base_score"),
        "score",
    )


def _sums(tree: SuffixTree, codes: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """Log10 probability of each of ``size`` texts; equal windows are looked up once."""
    packed = np.sort(codes << 15 | owners)
    first = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
    times = np.diff(np.append(first, len(packed)))
    codes, owners = packed[first] >> 15, packed[first] & (1 << 15) - 1
    new = np.append(True, codes[1:] != codes[:-1])
    return np.bincount(owners, times * tree.log_probability(codes[new])[new.cumsum() - 1], size)


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; a seventh of the ids is held out of the learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
