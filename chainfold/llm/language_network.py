"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each run of letters byte by byte in both directions and gives every position a
distribution over the languages. A word's log-probabilities are the mean of its positions, a document's
their sum over all its words. Weights are trained in numpy by backpropagation through time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.llm.texts import fold, free_name, labelled_sample, map_rows, read_table, resident, text_results

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST = 32


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case. Numerals such as \u00bd or \u00b2 are no letters, so a run needs one besides them."""
    return [word for word in LETTERS.findall(text.lower()) if word.isalpha() or any(map(str.isalpha, word))] if text else []


def stretches(word: str) -> list[bytes]:
    """A word's bytes in parts that the network reads at once."""
    raw = word.encode()
    return [raw[at : at + LONGEST] for at in range(0, len(raw), LONGEST)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Direction:
    """Gated recurrent cell: ``inputs`` has a row per byte, ``states`` feeds the last state back."""

    inputs: np.ndarray
    states: np.ndarray

    def run(self, steps: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """States after every step of a batch (steps x words), and what the way back needs."""
        size = len(self.states)
        state = np.zeros((steps.shape[1], size), np.float32)
        states, kept = np.empty((*steps.shape, size), np.float32), []
        for t, codes in enumerate(steps):
            given = self.inputs[codes]
            gates = _sigmoid(given[:, : 2 * size] + state @ self.states[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            fed = reset * state
            fresh = np.tanh(given[:, 2 * size :] + fed @ self.states[:, 2 * size :])
            kept.append((state, update, reset, fed, fresh))
            state = states[t] = update * state + (1 - update) * fresh
        return states, kept

    def back(self, steps: np.ndarray, kept: list[tuple[np.ndarray, ...]], errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight tables for the errors of every state."""
        size = len(self.states)
        of_inputs, of_states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        error = np.zeros_like(errors[0])
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, fed, fresh = kept[t]
            error = error + errors[t]
            at_fresh = error * (1 - update) * (1 - fresh**2)
            at_fed = at_fresh @ self.states[:, 2 * size :].T
            at_gates = np.hstack((error * (state - fresh) * update * (1 - update), at_fed * state * reset * (1 - reset)))
            of_states[:, : 2 * size] += state.T @ at_gates
            of_states[:, 2 * size :] += fed.T @ at_fresh
            np.add.at(of_inputs, steps[t], np.hstack((at_gates, at_fresh)))
            error = error * update + at_fed * reset + at_gates @ self.states[:, : 2 * size].T
        return of_inputs, of_states


@dataclass
class LanguageNetwork:
    """Two directions and the layer that labels positions."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None
    kept_words: int = 150_000

    def weights(self) -> list[np.ndarray]:
        return [self.forward.inputs, self.forward.states, self.backward.inputs, self.backward.states, self.output, self.bias]

    def label(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Log-probabilities of every position, the states they come from, and what training needs."""
        ahead, kept_ahead = self.forward.run(steps)
        behind, kept_behind = self.backward.run(steps[::-1])
        states = np.concatenate((ahead, behind[::-1]), axis=2)
        raw = states @ self.output + self.bias
        raw -= raw.max(axis=2, keepdims=True)
        return raw - np.log(np.exp(raw).sum(axis=2, keepdims=True)), states, (kept_ahead, kept_behind)

    def gradients(self, steps: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over the positions, in the order of ``weights``."""
        logs, states, (kept_ahead, kept_behind) = self.label(steps)
        errors = np.exp(logs)
        errors[:, np.arange(len(labels)), labels] -= 1
        errors /= steps.size
        at_states = errors @ self.output.T
        size = at_states.shape[2] // 2
        ahead = self.forward.back(steps, kept_ahead, at_states[:, :, :size])
        behind = self.backward.back(steps[::-1], kept_behind, at_states[::-1, :, size:])
        return [*ahead, *behind, np.einsum("tbs,tbl->sl", states, errors), errors.sum((0, 1))]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Mean log-probabilities of each word's positions; long words are read in stretches."""
        found = np.zeros((len(words), len(self.languages)), np.float32)
        lengths = np.zeros((len(words), 1), np.float32)
        by_length: dict[int, list[tuple[int, bytes]]] = {}
        for place, word in enumerate(words):
            for part in stretches(word):
                by_length.setdefault(len(part), []).append((place, part))
        for length, parts in by_length.items():
            for at in range(0, len(parts), 4096):
                places, raws = zip(*parts[at : at + 4096], strict=True)
                steps = np.frombuffer(b"".join(raws), np.uint8).reshape(-1, length).T
                np.add.at(found, list(places), self.label(steps)[0].sum(axis=0))
                np.add.at(lengths, list(places), length)
        return found / lengths

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its probability for every text; each distinct word is read once."""
        split = [letter_words(text) for text in texts]
        new = set().union(*split).difference(self.known)
        if self.scores is None or len(self.known) + len(new) > self.kept_words:
            self.known, self.scores, new = {}, np.empty((0, len(self.languages)), np.float32), set().union(*split)
        if new:
            fresh = list(new)
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            self.scores = np.concatenate((self.scores, self.word_scores(fresh)))
        names, chances = [], []
        for words in split:
            if not words or not self.languages:
                names.append(UNKNOWN)
                chances.append(0.0)
                continue
            total = self.scores[[self.known[word] for word in words]].sum(axis=0, dtype=float)
            shares = np.exp(total - total.max())
            names.append(self.languages[int(shares.argmax())])
            chances.append(float(1 / shares.sum()))
        return names, chances


def kept_network(network: LanguageNetwork) -> LanguageNetwork:
    """The network as the worker's last task left it, whose word scores the next task goes on using."""
    return resident(b"".join(w.tobytes() for w in network.weights()), lambda: network)


def new_network(languages: list[str], size: int, seed: int) -> LanguageNetwork:
    rng = np.random.default_rng(seed)

    def weights(rows: int, columns: int) -> np.ndarray:
        return (rng.standard_normal((rows, columns)) / np.sqrt(size)).astype(np.float32)

    return LanguageNetwork(languages, *(Direction(weights(256, 3 * size), weights(size, 3 * size)) for _ in range(2)), weights(2 * size, len(languages)), np.zeros(len(languages), np.float32))


def train_network(words: list[str], languages: list[str], size: int = 16, passes: int = 5, batch: int = 128, rate: float = 0.01, seed: int = 5) -> LanguageNetwork:
    """Train on words with the language of the text that each comes from, by Adam over batches of equal length."""
    names = sorted(set(languages))
    network = new_network(names, size, seed)
    by_length: dict[int, list[tuple[bytes, int]]] = {}
    for word, language in zip(words, languages, strict=True):
        for part in stretches(word):
            by_length.setdefault(len(part), []).append((part, names.index(language)))
    rng = np.random.default_rng(seed)
    weights = network.weights()
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    count = 0
    for turn in range(passes if len(names) > 1 else 0):
        batches = []
        for length, rows in by_length.items():
            order = rng.permutation(len(rows))
            batches += [(length, [rows[i] for i in order[at : at + batch]]) for at in range(0, len(rows), batch)]
        for place in rng.permutation(len(batches)):
            length, rows = batches[place]
            raws, labels = zip(*rows, strict=True)
            steps = np.frombuffer(b"".join(raws), np.uint8).reshape(-1, length).T
            count += 1
            pace = rate * (1 - turn / passes) * np.sqrt(1 - 0.999**count) / (1 - 0.9**count)
            for w, mean, square, g in zip(weights, means, squares, network.gradients(steps, np.array(labels)), strict=True):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                w -= (pace * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return network


def learn_languages(documents: DataFrame, sample_texts: int = 2000, sample_words: int = 20_000) -> LanguageNetwork:
    """Train on at most ``sample_words`` distinct words of at most ``sample_texts`` documents with a language."""
    schema = pa.schema([("label", pa.string()), ("word", pa.string())])

    def rows(columns: dict[str, list]) -> dict[str, list]:
        pairs = {(label, word) for label, text in zip(columns["label"], columns["text"], strict=True) for word in letter_words(text)}
        return {"label": [label for label, _ in pairs], "word": [word for _, word in pairs]}

    words = map_rows(labelled_sample(documents, documents, "lang", sample_texts), rows, schema).distinct()
    chosen = words.orderBy(F.xxhash64("label", "word"), "label", "word").limit(sample_words).collect()
    return train_network([row["word"] for row in chosen], [row["label"] for row in chosen])


def identify_languages(documents: DataFrame, network: LanguageNetwork) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    Texts that are null or have no letter get ``und`` and a score of 0, as do all texts where nothing
    could be learned. Repeated rows get the same result; columns other than doc_id and text are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def rows(columns: dict[str, list]) -> dict[str, list]:
        names, scores = kept_network(network).identify(columns["text"])
        return {"doc_id": columns["doc_id"], "lang_pred": names, "score": scores}

    return map_rows(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), rows, schema)


def keep_known_languages(documents: DataFrame, network: LanguageNetwork, least_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose language is told with at least ``least_score``."""
    schema = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])

    def rows(texts: list[str | None]) -> dict[str, list]:
        return dict(zip(schema.names, kept_network(network).identify(texts), strict=True))

    name = free_name(documents, "language")
    found = documents.withColumn(name, text_results(documents.sparkSession, rows, schema))
    return found.where((F.col(f"{name}.lang_pred") != UNKNOWN) & (F.col(f"{name}.score") >= least_score)).drop(name)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of the learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(documents, learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
