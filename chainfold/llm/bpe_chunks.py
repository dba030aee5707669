"""Byte-level BPE encoding that reuses chunks which documents share.

A rolling hash of eight bytes picks the chunk ends, so equal passages fall into equal chunks wherever
they stand. Chunks are encoded once per worker. Each join of two chunks is repaired: the bytes from the
last sure token start before it to the first one after it are encoded anew as one piece, after which the
ids are those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainfold.llm.texts import map_rows, read_table
from chainfold.llm.vocabularies import UNSETTLED, byte_alphabet, tokenizer_file

#: Pattern by which byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = 32
#: Bytes after which a space starts a new token: visible ASCII, and ends of letters that end no white space.
SURE = np.array([33 <= b <= 126 or 0xAA <= b <= 0xBF and b != 0xAF for b in range(256)])


class ChunkEncoder:
    """Encodes and decodes whole texts with one byte-level vocabulary; keeps the ids of recent chunks."""

    def __init__(self, path: str, mean_bytes: int = 1024, kept_chunks: int = 20_000) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in added}
        self.quick = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.plain = Tokenizer.from_file(path)
        self.plain.no_truncation()
        self.plain.no_padding()
        pieces = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in added.items()}
        self.pieces = np.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], object)
        self.limit = np.uint64(2**64 // mean_bytes)
        self.kept_chunks = kept_chunks
        self.known: dict[bytes, bytes] = {}

    def encode_piece(self, piece: bytes) -> bytes:
        """Ids of a piece as little-endian 32-bit integers."""
        text = piece.decode()
        if not text.isascii() and UNSETTLED.search(text):
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.quick.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()

    def encode_chunk(self, chunk: bytes) -> bytes:
        ids = self.known.get(chunk)
        if ids is None:
            if len(self.known) >= self.kept_chunks:
                self.known.clear()
            ids = self.known[chunk] = self.encode_piece(chunk)
        return ids

    def chunk_ends(self, raw: np.ndarray) -> np.ndarray:
        """Places where the hash of the eight bytes before them is low."""
        if len(raw) < 9:
            return np.empty(0, np.int64)
        window = np.lib.stride_tricks.sliding_window_view(raw, 8)
        hashes = np.ascontiguousarray(window).view("<u8")[:, 0] * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        return np.flatnonzero(hashes < self.limit) + 8

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, joined from its chunks."""
        data = text.encode()
        raw = np.frombuffer(data, np.uint8)
        ends = self.chunk_ends(raw)
        sure = np.flatnonzero((raw[1:] == SPACE) & SURE[raw[:-1]]) + 1
        if not len(ends) or not len(sure):
            return self.encode_chunk(data) if data else b""
        # The repaired piece of a join lies between the sure token starts on both sides of it.
        place = np.searchsorted(sure, ends)
        before = np.where(place > 0, sure[place - 1], 0)
        after = np.where(place < len(sure), sure[np.minimum(place, len(sure) - 1)], len(data))
        found, at = [], 0
        for start, end in zip(before.tolist(), after.tolist(), strict=True):
            if start > at:
                found.append(self.encode_chunk(data[at:start]))
            start = max(start, at)
            if end > start:
                found.append(self.encode_piece(data[start:end]))
            at = max(at, end)
        if at < len(data):
            found.append(self.encode_chunk(data[at:]))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """Text of the ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(self.pieces[np.frombuffer(ids, "<u4")].tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a vocabulary file."""
    return ChunkEncoder(path)


ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file that all workers can read. Null and empty texts
    have no ids; repeated rows are encoded each; columns other than doc_id and text are ignored.
    """

    def rows(columns: dict[str, list]) -> dict[str, list]:
        encode = chunk_encoder(vocabulary).encode
        return {"doc_id": columns["doc_id"], "ids": [encode(text or "") for text in columns["text"]]}

    return map_rows(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), rows, ENCODED)


def digest_encoding(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of every text's ids and of the text that they decode to."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def rows(columns: dict[str, list]) -> dict[str, list]:
        encoder = chunk_encoder(vocabulary)
        ids = columns["ids"]
        decoded = (encoder.decode(i).encode() for i in ids)
        return {
            "doc_id": columns["doc_id"],
            "n_tokens": [len(i) // 4 for i in ids],
            "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in decoded],
        }

    return map_rows(encode_texts(documents, vocabulary), rows, schema)


def encoding_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encoding digests of every document, by default with ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    return digest_encoding(read_table(spark, data_dir, "documents"), vocabulary or tokenizer_file("byte_bpe_50k.json"))
