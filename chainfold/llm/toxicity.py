"""Toxicity scores from the nearest labelled texts by exact TF-IDF cosine.

The terms of a text are its words, cut after every fifth letter, so that inflected forms share their
beginning and scripts without spaces are covered whole. Every term of every sampled example counts,
weighted by its rarity and by how far its presence goes with the label: ordinary words hardly matter,
while an insult seen in a few examples still does.

Similar examples lie in one block of the index, which knows the highest weight of every common term in
each block. With what the short lists of rare terms add, these bound the cosines of a whole block, and
blocks that can't reach a text's nearest examples are never scored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.llm.texts import fold, labelled_sample, map_rows, read_table

TERMS = re.compile(r"[^\W\d_]{1,5}")
#: Examples in a block.
BLOCK = 64
#: Terms in more than this share of the examples have their weights laid out by block.
COMMON = 0.03
#: More than single precision can lose in a cosine.
SLACK = 1e-5
#: Log-likelihood ratio that a term without any tie to the label passes once in 200 times.
CHANCE = 8.0
SMALLEST_WEIGHT = 0.01


def count_terms(text: str | None) -> Counter[str]:
    """How often a text has each of its terms; null counts as empty."""
    return Counter(TERMS.findall(text.lower())) if text else Counter()


@dataclass
class ExampleIndex:
    """Labelled vectors of unit length over ``terms``, similar ones side by side.

    Example ``e`` has the terms ``places[starts[e]:starts[e + 1]]`` with the weights at the same places.
    What can be derived from these is made where it is first used, so little is sent to workers.
    """

    terms: str
    factors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    base_rate: float
    slope: float = 1.0
    shift: float = 0.0

    @cached_property
    def known(self) -> dict[str, int]:
        return {term: place for place, term in enumerate(self.terms.split("\n"))}

    @cached_property
    def lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inverted lists, one after another: where each term's list starts, the examples in it and their weights."""
        order = self.places.argsort(kind="stable")
        examples = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        return np.searchsorted(self.places[order], np.arange(len(self.factors) + 1)), examples[order], self.weights[order].astype(float)

    @cached_property
    def rows(self) -> np.ndarray:
        """Row of each common term in the blocks, -1 for the others."""
        common = np.diff(self.lists[0]) > COMMON * len(self.ids)
        return np.where(common, common.cumsum() - 1, -1)

    @cached_property
    def blocks(self) -> np.ndarray:
        """Weights by block, row of a common term, and example in the block."""
        found = np.zeros((-(-len(self.ids) // BLOCK), self.rows.max(initial=-1) + 1, BLOCK), np.float32)
        examples, rows = np.repeat(np.arange(len(self.ids)), np.diff(self.starts)), self.rows[self.places]
        common = rows >= 0
        found[examples[common] // BLOCK, rows[common], examples[common] % BLOCK] = self.weights[common]
        return found

    @cached_property
    def peaks(self) -> np.ndarray:
        """The highest weight of each common term (rows) in each block (columns)."""
        return np.ascontiguousarray(self.blocks.max(axis=2).T)

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places of a text's known terms and their weights, of unit length."""
        found = {place: count for term, count in counts.items() if (place := self.known.get(term)) is not None}
        places = np.fromiter(found, np.int64, len(found))
        weights = (1 + np.log(np.fromiter(found.values(), float, len(found)))) * self.factors[places]
        return places, (weights / (np.sqrt((weights**2).sum()) or 1.0)).astype(np.float32)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[list[tuple[float, int]]]:
        """For each vector the ``k`` examples of highest cosine above 0 as (cosine, number).

        Cosines are rounded to five decimals, and ties go to the smaller id.
        """
        if not len(self.ids):
            return [[] for _ in vectors]
        asked = np.zeros((len(vectors), len(self.peaks)), np.float32)
        rare = np.zeros((len(vectors), *self.blocks.shape[::2]), np.float32)
        for text, (places, weights) in enumerate(vectors):
            common = self.rows[places] >= 0
            asked[text, self.rows[places[common]]] = weights[common]
            rare[text] = self._from_lists(places[~common], weights[~common]).reshape(rare.shape[1:])
        bounds = asked @ self.peaks + rare.max(axis=2)
        cosines = np.zeros_like(rare)
        least = np.full((len(vectors), 1), 2 * SLACK, np.float32)
        # The most promising blocks set a cosine that the others must be able to reach.
        few = min(2, bounds.shape[1])
        best = np.argpartition(bounds, -few, axis=1)[:, -few:]
        first = np.zeros(bounds.shape, bool)
        np.put_along_axis(first, best, True, axis=1)
        for turn in (first, ~first):
            turn &= bounds >= least - SLACK
            for block in np.flatnonzero(turn.any(axis=0)):
                texts = np.flatnonzero(turn[:, block])
                cosines[texts, block] = rare[texts, block] + asked[texts] @ self.blocks[block]
            flat = (np.take_along_axis(cosines, best[:, :, None], axis=1) if turn is first else cosines).reshape(len(vectors), -1)
            if flat.shape[1] > k:
                least = np.maximum(least, np.partition(flat, -k, axis=1)[:, -k, None])
        return [self._ranked(np.flatnonzero(row >= limit - SLACK), row, k) for row, limit in zip(flat, least, strict=True)]

    def _from_lists(self, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the given terms add to the cosine of every example."""
        starts, examples, held = self.lists
        lengths = starts[places + 1] - starts[places]
        at = np.repeat(starts[places] - lengths.cumsum() + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(examples[at], np.repeat(weights, lengths) * held[at], len(self.blocks) * BLOCK)

    def _ranked(self, chosen: np.ndarray, cosines: np.ndarray, k: int) -> list[tuple[float, int]]:
        found = cosines[chosen].astype(float).round(5)
        return [(float(found[i]), int(chosen[i])) for i in np.lexsort((self.ids[chosen], -found))[:k]]

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Share of toxic neighbours, each weighted by its cosine, drawn towards the base rate as half a vote."""
        total = sum(cosine for cosine, _ in near)
        return (sum(cosine * self.labels[number] for cosine, number in near) + 0.5 * self.base_rate) / (total + 0.5)

    def score(self, near: list[tuple[float, int]]) -> float:
        """Probability of the toxic label, given the neighbours."""
        return float(1 / (1 + np.exp(-self.slope * _log_odds(self.vote(near)) - self.shift)))

    def calibrated(self, k: int, most: int = 2000) -> ExampleIndex:
        """The same index with slope and shift of the votes' log odds fitted to the labels of up to ``most`` examples.

        Each example is judged by its neighbours without its own label. Few examples leave the votes nearly as
        they are. What this index has derived stays behind, so the new one is small to send.
        """
        picked = range(0, len(self.ids), -(-len(self.ids) // most) or 1)
        vectors = [(self.places[at], self.weights[at]) for at in (slice(self.starts[e], self.starts[e + 1]) for e in picked)]
        near = [found for at in range(0, len(vectors), 256) for found in self.nearest(vectors[at : at + 256], k + 1)]
        odds = _log_odds(np.array([self.vote([x for x in found if x[1] != e][:k]) for e, found in zip(picked, near, strict=True)]))
        inputs, labels = np.stack([odds, np.ones(len(odds))], axis=1), self.labels[list(picked)]
        prior = weights = np.array([1.0, 0.0])
        for _ in range(30):
            rates = 1 / (1 + np.exp(-inputs @ weights))
            slopes = inputs.T @ (rates - labels) + weights - prior
            weights = weights - np.linalg.solve((inputs.T * (rates * (1 - rates))) @ inputs + np.eye(2), slopes)
        return replace(self, slope=max(float(weights[0]), 0.1), shift=float(weights[1]))


def _log_odds(rate: float | np.ndarray) -> float | np.ndarray:
    return np.log(rate / (1 - rate))


def association(toxic: np.ndarray, held: np.ndarray, all_toxic: float, size: int) -> np.ndarray:
    """Log-likelihood ratio of terms in ``held`` texts, ``toxic`` of them toxic, against terms that ignore the label."""

    def part(seen: np.ndarray, whole: float) -> np.ndarray:
        expected = np.maximum(whole * held / max(size, 1), 1e-300)
        missing = np.maximum(whole - expected, 1e-300)
        return seen * np.log(np.maximum(seen, 1e-300) / expected) + (whole - seen) * np.log(np.maximum(whole - seen, 1e-300) / missing)

    return np.maximum(2 * (part(toxic, all_toxic) + part(held - toxic, size - all_toxic)), 0.0)


def similar_together(points: np.ndarray) -> np.ndarray:
    """Order of the points in which every ``BLOCK`` lie close together: halves along the widest direction, again and again."""
    done, open_groups = [], [np.arange(len(points))]
    while open_groups:
        group = open_groups.pop()
        if len(group) <= BLOCK:
            done.append(group)
            continue
        centred = points[group] - points[group].mean(axis=0)
        widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        group = group[np.argsort(centred @ widest, kind="stable")]
        middle = max(len(group) // BLOCK // 2, 1) * BLOCK
        open_groups += [group[middle:], group[:middle]]
    return np.concatenate(done)


def build_index(ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, terms: pa.Array, counts: np.ndarray) -> ExampleIndex:
    """Index of examples with ``sizes`` terms each, whose ``terms`` and ``counts`` follow one another.

    Examples without a term only set the base rate.
    """
    coded = terms.dictionary_encode()
    names = coded.dictionary.to_pylist()
    places = coded.indices.to_numpy(zero_copy_only=False)
    plain, labels = labels[sizes == 0], labels[sizes > 0]
    ids, sizes = ids[sizes > 0], sizes[sizes > 0]
    owners = np.repeat(np.arange(len(ids)), sizes)
    held = np.bincount(places, minlength=len(names))
    strength = association(np.bincount(places, labels[owners], len(names)), held, labels.sum(), len(ids))
    # A term that ignores the label keeps a small weight, so texts of such terms have neighbours too.
    factors = (np.log((1 + len(ids)) / (1 + held)) + 1) * np.sqrt(np.maximum(strength - CHANCE, 0) + SMALLEST_WEIGHT)
    weights = (1 + np.log(counts)) * factors[places]
    weights /= np.sqrt(np.bincount(owners, weights**2, len(ids)))[owners]
    if len(ids):
        # Random directions keep distances well enough to tell what is similar.
        directions = np.random.default_rng(0).standard_normal((32, len(names)))
        order = similar_together(np.stack([np.bincount(owners, weights * way[places], len(ids)) for way in directions], axis=1))
        starts = np.concatenate(([0], sizes.cumsum()))
        moved = np.concatenate([np.arange(starts[e], starts[e + 1]) for e in order])
        ids, labels, sizes, places, weights = ids[order], labels[order], sizes[order], places[moved], weights[moved]
    starts = np.concatenate(([0], sizes.cumsum())).astype(np.int64)
    rate = (plain.sum() + 0.5) / (len(plain) + 10)
    return ExampleIndex("\n".join(names), factors, ids, labels, starts, places.astype(np.int32), weights.astype(np.float32), float(rate))


def learn_examples(documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000, neighbours: int = 7) -> ExampleIndex:
    """Calibrated index of at most ``sample_rows`` labelled texts over all their terms.

    Texts are counted where they lie; only their terms and counts are gathered.
    """
    sample = labelled_sample(documents, labels, "toxic", sample_rows).where("label in (0, 1)")
    schema = pa.schema([("doc_id", pa.int64()), ("label", pa.int64()), ("terms", pa.list_(pa.string())), ("counts", pa.list_(pa.int32()))])

    def rows(columns: dict[str, list]) -> dict[str, list]:
        found = [dict(sorted(count_terms(text).items())) for text in columns["text"]]
        return {"doc_id": columns["doc_id"], "label": columns["label"], "terms": [list(x) for x in found], "counts": [list(x.values()) for x in found]}

    typed = sample.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("label").cast("bigint").alias("label"), F.col("text").cast("string").alias("text"))
    found = map_rows(typed, rows, schema).toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
    terms, counts = (pa.concat_arrays(found[name].chunks or [pa.array([], schema.field(name).type)]) for name in ("terms", "counts"))
    sizes = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    index = build_index(found["doc_id"].to_numpy(), found["label"].to_numpy().astype(float), sizes, terms.flatten(), counts.flatten().to_numpy(zero_copy_only=False))
    return index.calibrated(neighbours) if len(index.ids) else index


def score_toxicity(documents: DataFrame, index: ExampleIndex, neighbours: int = 7) -> DataFrame:
    """doc_id, score (0 to 1) and evidence (ids of the nearest examples) of every whole text.

    Texts that share no term with any example, null and empty ones among them, are near none and are
    scored by the rate of toxic examples without letters. Repeated rows get the same score; columns
    other than doc_id and text are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])
    # Workers load a broadcast index once and keep it for their next tasks.
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def rows(columns: dict[str, list]) -> dict[str, list]:
        index = shared.value
        near = index.nearest([index.vector(count_terms(text)) for text in columns["text"]], neighbours)
        return {"doc_id": columns["doc_id"], "score": [index.score(found) for found in near], "evidence": [index.ids[[number for _, number in found]].tolist() for found in near]}

    return map_rows(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), rows, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of the learning."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = score_toxicity(documents, learn_examples(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
