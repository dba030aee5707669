"""Best-fit packing of token sequences, with underfull bins merged up a tree.

Every partition packs its own pieces by best fit and emits the bins that are nearly full. The others
travel on as single items to a quarter as many partitions, which pack them again, until few are left
or a round no longer saves bins.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from chainfold.llm.texts import map_rows, read_table, resident, split_words
from chainfold.llm.vocabularies import UNSETTLED, byte_alphabet, tokenizer_file

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
BINS = pa.schema([("size", pa.int64()), ("full", pa.bool_()), *((name, pa.list_(pa.int64())) for name in PIECES.names)])


#: Pattern of the runs that a word-end vocabulary encodes one by one.
RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END, MARK = "</w>", "\x01"


class WordEncoder:
    """Encodes whole texts for a vocabulary that lowers case, drops white space and marks word ends.

    No token spans white space, so each word is encoded once and its ids are remembered.
    """

    def __init__(self, path: str, kept_words: int = 400_000) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.plain = Tokenizer.from_file(path)
        self.plain.no_truncation()
        self.plain.no_padding()
        alphabet = byte_alphabet()
        added = {token["content"] for token in spec["added_tokens"]}
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            stem = token.removesuffix(WORD_END)
            raw = bytes(alphabet[c] for c in stem) if token not in added else b""
            if raw and MARK.encode() not in raw:
                ranks[raw + MARK.encode() * (stem != token)] = rank
        # The mark stands for the word end; it joins the last byte first, as those tokens rank lowest.
        ranks[MARK.encode()] = max(ranks.values()) + 1
        self.quick = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.kept_words = kept_words
        self.known: dict[bytes, bytes] = {}

    def encode_word(self, raw: bytes) -> bytes:
        word = raw.decode()
        if "<|" in word or MARK in word or UNSETTLED.search(word):
            ids = self.plain.encode(word, add_special_tokens=False).ids
        else:
            lower = word.lower() if "\u03a3" not in word else "".join(c.lower() for c in word)
            ids = [i for run in RUNS.findall(lower) for i in self.quick.encode_ordinary(run + MARK)]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        words = split_words(text)
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > self.kept_words:
            self.known.clear()
            new = set(words)
        for word in new:
            self.known[word] = self.encode_word(word)
        return b"".join(map(self.known.__getitem__, words))


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file."""
    return resident(("words", path), lambda: WordEncoder(path))


def cut_documents(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, the end token included."""
    end = np.array([end_id], "<u4").tobytes()

    def rows(columns: dict[str, list]) -> dict[str, list]:
        encode, found = word_encoder(vocabulary).encode, []
        for doc_id, text in zip(columns["doc_id"], columns["text"], strict=True):
            ids = encode(text) + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                found.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        return dict(zip(PIECES.names, map(list, zip(*found, strict=True)), strict=True))

    return map_rows(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), rows, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item places: the largest items first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(rooms, (sizes[item], -1))
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if room > sizes[item]:
            insort(rooms, (room - sizes[item], chosen))
    return bins


def _packer(capacity: int, full_from: int, most_items: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that packs its rows (bins of earlier rounds) in lots of ``most_items``."""

    def pack(rows: dict[str, list]) -> pa.RecordBatch:
        merged: dict[str, list] = {name: [] for name in BINS.names}
        for members in best_fit(rows["size"], capacity):
            size = sum(rows["size"][i] for i in members)
            merged["size"].append(size)
            merged["full"].append(size >= full_from)
            for name in PIECES.names:
                merged[name].append([x for i in members for x in rows[name][i]])
        return pa.RecordBatch.from_pydict(merged, schema=BINS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {name: [] for name in BINS.names}
        for batch in batches:
            for name, values in batch.to_pydict().items():
                held[name] += values
            if len(held["size"]) >= most_items:
                yield pack(held)
                held = {name: [] for name in BINS.names}
        if held["size"]:
            yield pack(held)

    return run


PLACED = pa.schema([*PIECES, ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _place(columns: dict[str, list]) -> dict[str, list]:
    """One row per piece with its sequence and its place there."""
    found: dict[str, list] = {name: [] for name in PLACED.names}
    for row, sequence_id in enumerate(columns["sequence_id"]):
        lengths = columns["length"][row]
        for name in PIECES.names:
            found[name] += columns[name][row]
        found["sequence_id"] += [sequence_id] * len(lengths)
        found["offset"] += np.cumsum([0, *lengths[:-1]]).tolist()
    return found


def pack_texts(documents: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, lot: int = 50_000) -> DataFrame:
    """Pack the tokens of every document into as few sequences of ``capacity`` tokens as best fit finds.

    A document's tokens are those of its whole text and ``end_id``; null and empty texts have the end
    alone. Only documents longer than a sequence are cut. Repeated rows are packed each; columns other
    than doc_id and text are ignored; no documents give no rows. A task packs at most about ``lot``
    items at a time. Pieces and open bins are kept in the checkpoint folder between rounds.
    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = cut_documents(documents, vocabulary, capacity, end_id).checkpoint()
    items = pieces.count()
    bins = pieces.select(F.col("length").alias("size"), F.lit(False).alias("full"), *(F.array(name).alias(name) for name in PIECES.names))
    schema = from_arrow_schema(BINS)
    full_from = capacity - capacity // 256
    closed = bins.limit(0)
    parts = max(1, -(-items // lot))
    while True:
        packed = bins.repartition(parts).mapInArrow(_packer(capacity, full_from, 2 * lot), schema).checkpoint()
        bins = packed.where(~F.col("full"))
        left = bins.count()
        if parts == 1 or left > 0.95 * items:
            closed = closed.unionByName(packed)
            break
        closed = closed.unionByName(packed.where("full"))
        items, parts = left, max(1, parts // 4, -(-left // lot))
    numbered = closed.withColumn("sequence_id", F.monotonically_increasing_id())
    return map_rows(numbered, _place, PLACED)


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed, by default with ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    return pack_texts(read_table(spark, data_dir, "documents"), vocabulary or tokenizer_file("word_bpe_49k.json"))
