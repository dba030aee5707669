"""Near-duplicate texts: an exact Jaccard join of word shingles by parity sketches.

A sketch has a fixed number of words, and every shingle flips the bits of its hash in one of them. So two
sketches differ in at most as many words as the sets have unshared shingles. For sets that are similar
enough that number is bounded, and a sketch with more words than the bound has equal words in both: an
equi-join on sketch words, per band of set sizes, finds every such pair. Where more than one word must be
equal, each text leaves out the most frequent ones to spare, so a passage that many texts hold brings few of
them together. Texts that meet form families, within which all pairs are verified in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainfold.llm.components import connected_components
from chainfold.llm.texts import map_batches, map_rows, read_table, resident
from chainfold.operators.joins import checked_broadcast

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(31)
#: Bits of a join key that hold its band.
BAND = np.uint64(63)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> SHIFT)) * MIX
    return (x ^ (x >> SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class ShingleSketcher:
    """Shingle sets and sketch words for sets that share ``percent`` of their union."""

    width: int
    percent: int
    growth: float = 1.5
    kept_words: int = 200_000
    known: dict[bytes, int] = field(default_factory=dict)

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct 64-bit hashes of the runs of ``width`` words, or of all words if there are fewer."""
        words = text.encode().lower().split() if text else []
        if not words:
            return np.empty(0, np.uint64)
        distinct = set(words)
        if len(self.known) + len(distinct) > self.kept_words:
            self.known.clear()
        for word in distinct.difference(self.known):
            self.known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        runs = max(1, len(words) - self.width + 1)
        total = np.zeros(runs, np.uint64)
        for k in range(min(self.width, len(words))):
            total = _mix(total + hashes[k : k + runs])
        return np.unique(total)

    def band(self, size: int) -> int:
        return int(np.log(size) / np.log(self.growth) + 1e-9)

    def largest(self, band: int) -> int:
        """Largest set size of a band."""
        size = max(1, int(self.growth ** (band + 1)) + 1)
        while self.band(size) > band:
            size -= 1
        return size

    def sketch(self, shingles: np.ndarray) -> list[dict]:
        """Join keys of a set: its sketch words in every band that holds a possible larger partner."""
        if not len(shingles):
            return []
        return [self._words(shingles, band) for band in range(self.band(len(shingles)), self.band(len(shingles) * 100 // self.percent) + 1)]

    def _words(self, shingles: np.ndarray, band: int) -> dict:
        """Hashes of the sketch words of a band, which ends each of them, and how many need not be looked at.

        A partner has at least one equal word more than ``spare``. Empty words count only if no other need be equal.
        """
        size, largest = len(shingles), self.largest(band)
        unshared = (100 - self.percent) * 2 * largest // (100 + self.percent)
        words = unshared + 2 + unshared // 8
        place = (_mix(shingles + MIX) >> np.uint64(11)) % np.uint64(words)
        order = np.argsort(place, kind="stable")
        used, starts = np.unique(place[order], return_index=True)
        parity = np.bitwise_xor.reduceat(shingles[order], starts)
        # No partner is larger than this, so no more words than ``differing`` can change.
        partner = min(largest, size * 100 // self.percent)
        differing = (100 - self.percent) * (size + partner) // (100 + self.percent)
        spare = len(used) - differing - 1
        if spare < 0:
            empty = np.setdiff1d(np.arange(words, dtype=np.uint64), used)
            used, parity = np.concatenate((used, empty)), np.concatenate((parity, np.zeros(len(empty), np.uint64)))
        keys = _mix(parity + _mix(used + np.uint64(band << 33))) & ~BAND | np.uint64(band)
        return {"spare": max(0, spare), "keys": keys.view(np.int64)}


CLASSES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("text_class", pa.int64())])
KEYS = pa.schema([("key", pa.int64()), ("text_class", pa.int64()), ("spare", pa.int32())])


def _set_hash(shingles: np.ndarray) -> int | None:
    """Hash that equal sets share; null for an empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def _text_classes(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Shingle count and class of every text; equal sets are one class."""

    def rows(columns: dict[str, list]) -> dict[str, list]:
        sketcher = resident((width, percent), lambda: ShingleSketcher(width, percent))
        sets = [sketcher.shingles(text) for text in columns["text"]]
        return {"doc_id": columns["doc_id"], "n_shingles": [len(s) for s in sets], "text_class": [_set_hash(s) for s in sets]}

    return map_rows(documents, rows, CLASSES)


def _sketch_texts(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """A row for each join key of every text. They take more room than the texts' classes, so they aren't stored."""

    def rows(columns: dict[str, list]) -> dict[str, list]:
        sketcher = resident((width, percent), lambda: ShingleSketcher(width, percent))
        sets = [sketcher.shingles(text) for text in columns["text"]]
        bands = [(_set_hash(s), band["spare"], band["keys"]) for s in sets for band in sketcher.sketch(s)]
        if not bands:
            return {name: [] for name in KEYS.names}
        classes, spares, keys = zip(*bands, strict=True)
        sizes = [len(k) for k in keys]
        return {"key": np.concatenate(keys), "text_class": np.repeat(classes, sizes), "spare": np.repeat(np.array(spares, np.int32), sizes)}

    return map_rows(documents, rows, KEYS)


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and text class, one for each class that isn't alone with its key."""
    last, met = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch[name].to_numpy() for name in KEYS.names]
        if last is not None:
            rows = [np.concatenate(pair) for pair in zip(last, rows, strict=True)]
        keys, classes, _ = rows
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (classes[1:] != classes[:-1])))
        rows = [column[new] for column in rows]
        same = rows[0][1:] == rows[0][:-1]
        before = np.concatenate(([met], same))
        shared = before[:-1] | same
        last, met = [column[-1:] for column in rows], before[-1]
        yield pa.RecordBatch.from_arrays([pa.array(column[:-1][shared]) for column in rows], schema=KEYS)
    if met:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in last], schema=KEYS)


def _meetings(keys: DataFrame) -> DataFrame:
    """Links that connect all text classes with a common key, less the most frequent keys that each can spare.

    A class and its partner have more keys in common than either can spare, so the rarest of those stays with both.
    Most keys occur once and go no further than the first shuffle. A text has each of its many keys once, so even
    a key of all texts is a small part of the rows.
    """
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartition(parts, "key").sortWithinPartitions("key", "text_class")
    shared = map_batches(ordered, _shared_keys, KEYS).checkpoint()
    counted = shared.join(shared.groupBy("key").count().where("count > 1"), "key")
    frequent_first = Window.partitionBy("text_class", F.col("key").bitwiseAND(int(BAND))).orderBy(F.desc("count"), "key")
    kept = counted.withColumn("place", F.row_number().over(frequent_first)).where("place > spare").select("key", "text_class").checkpoint()
    return kept.join(kept.groupBy("key").agg(F.min("text_class").alias("b")), "key").select(F.col("text_class").alias("a"), "b").where("a != b")


def shared_sizes(sets: list[np.ndarray], columns: int = 5_000) -> np.ndarray:
    """Intersection sizes of all pairs of sets, from products of membership matrices of bounded width."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place, owners = (np.cumsum(shared) - 1)[place][shared[place]], owners[shared[place]]
    total = np.zeros((len(sets), len(sets)))
    order = np.argsort(place, kind="stable")
    place, owners = place[order], owners[order]
    for first in range(0, int(shared.sum()), columns):
        low, high = np.searchsorted(place, (first, first + columns))
        members = np.zeros((len(sets), columns), np.float32)
        members[owners[low:high], place[low:high] - first] = 1
        total += members @ members.T
    return total


def _trees(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links from every item to the first one of its component."""
    found, left = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if left[root]:
            left[root] = False
            front = np.array([root])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & left)
                left[front] = False
                found += [(int(i), root) for i in front]
    return found


def link_texts(documents: DataFrame, width: int = 5, percent: int = 80, block: int = 400, block_shingles: int = 400_000) -> DataFrame:
    """Shingle count and component of every document.

    Words ``[^\\x20\\x09-\\x0D]+`` are taken with A-Z lower-cased. Two documents link when at least ``percent``
    of the union of their distinct ``width``-word shingles is shared; a text with fewer words is one
    shingle, and null texts and those without words link with nothing. A component is the smallest doc_id
    that links reach. Documents without an id keep a null component unless an equal text has an id.
    Repeated rows are all returned; columns other than doc_id and text are ignored.

    Equal sets are joined as one. A family of more than ``block`` texts or ``block_shingles`` shingles is verified in
    pairs of blocks, so no task holds more than two blocks, and only trees of links leave a task.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = _text_classes(documents, width, percent).checkpoint()
    first = sketched.where("text_class is not null").groupBy("text_class").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"))

    met = _meetings(_sketch_texts(documents.where("doc_id is not null"), width, percent))
    families = connected_components(met).select(F.col("node").alias("text_class"), F.col("component").alias("family")).join(first, "text_class").checkpoint()

    sizes = families.groupBy("family").agg(F.ceil(F.greatest(F.count("*") / block, F.sum("size") / block_shingles)).cast("int").alias("blocks"))
    placed = families.join(sizes, "family").withColumn("own", F.pmod(F.hash("text_class"), F.col("blocks")))
    seats = placed.select("first_id", "text_class", "family", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    seats = seats.select("first_id", "text_class", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def verify(table: pa.Table) -> pa.Table:
        sketcher = ShingleSketcher(width, percent)
        found = {}
        for doc_id, kind, text in zip(*(table[name].to_pylist() for name in ("first_id", "text_class", "text")), strict=True):
            shingles = sketcher.shingles(text)
            if _set_hash(shingles) == kind:
                found[doc_id, kind] = shingles
        ids, sets, links = [doc_id for doc_id, _ in found], list(found.values()), []
        if len(ids) > 1:
            shared = shared_sizes(sets)
            lengths = np.array([len(s) for s in sets])
            links = _trees(100 * shared >= percent * (lengths[:, None] + lengths - shared))
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    texts = documents.join(checked_broadcast(seats), F.col("doc_id") == F.col("first_id")).select("first_id", "text_class", "text", "family", "low", "high")
    links = texts.groupBy("family", "low", "high").applyInArrow(verify, "a bigint, b bigint")
    linked = connected_components(links).withColumnRenamed("node", "first_id")
    classes = first.join(linked, "first_id", "left").select("text_class", F.coalesce("component", "first_id").alias("component_id"))
    return sketched.join(classes, "text_class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, less those that a document of a smaller id stands for.

    Rows with the same id are one document, of which one row stays; rows without an id all stay.
    """
    components = link_texts(documents, width, percent).checkpoint()
    repeated = components.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    gone = components.where("component_id != doc_id").select("doc_id")
    kept = documents.join(checked_broadcast(gone.unionByName(repeated)), "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept.select(documents.columns)
    again = documents.join(repeated, "doc_id", "left_semi").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.unionByName(again).select(documents.columns)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the documents that share nine tenths of their three-word shingles."""
    return link_texts(read_table(spark, data_dir, "documents"), width=3, percent=90)
