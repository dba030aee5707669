"""Run detection, the conversation trie and suffix-tree scores against plain versions, on rows invented here."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chainfold.llm import conversation_trie, period_runs, suffix_model

ODD_TEXTS = [None, "", " \n\t", "one", "one", "é ☃ 字", "x" * 50_000, "a b c\n" * 3000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids, empty and long texts, repeated rows and columns named like results."""
    rows = [(i, text, "en", "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "one", None, None), (3, "one", "en", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, runs string, score string")


def plain_runs(words):
    """Every stretch that repeats with a period, by trying all periods."""
    smallest = {}
    for period in range(1, len(words)):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(6, 4 * period):
                smallest.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted(((start, length, period) for (start, length), period in smallest.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_those_found_by_trying_all_periods():
    dice = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(dice.randrange(5)):
            words = []
            while dice.random() < 0.8:
                words += [dice.choice("abc") for _ in range(dice.randrange(1, 6))] * dice.randrange(1, 7)
                words = words[: len(words) - dice.randrange(2)]
            texts.append([word.encode() for word in words])
        assert period_runs.find_runs(texts) == [plain_runs(words) for words in texts]


def test_runs_of_odd_texts(odd_docs):
    found = period_runs.periodic_runs(odd_docs).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    by_id = {row.doc_id: row for row in found}
    assert [tuple(run) for run in by_id[7].runs] == [(0, 9000, 3)] and by_id[7].collapsed == "a b c"
    assert by_id[0].runs == [] and by_id[0].collapsed == "" and by_id[5].collapsed == "é ☃ 字"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    sums, rows = defaultdict(lambda: [0, 0, 0]), []
    for path in sorted(members, key=len, reverse=True):
        children, leaves, saved = sums[path]
        leaves, saved = leaves or 1, saved + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)
        if path:
            above = sums[path[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + leaves, above[2] + saved
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(members[path]), len(path), parent, len(members[path]), children, leaves, saved))
    return sorted(rows, key=str)


@pytest.mark.parametrize("task_nodes", [4, 1000])
def test_trie_equals_a_plain_one(spark, task_nodes):
    dice = random.Random(task_nodes)
    conversations = {c: [(dice.choice(["user", ""]), dice.choice("ab") * dice.randrange(3)) for _ in range(dice.randrange(6))] for c in range(60)}
    conversations[60] = [("user", "long")] * 200  # one deep branch
    conversations[61] = [("user", "long")] * 150 + [("user", "other")]
    rows = [(c, None if at == 0 else at * 7, role or None, text or None, "x") for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    dice.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], "conv_id bigint, turn bigint, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    trie = conversation_trie.prefix_trie(conversation_trie.conversation_paths(turns, ids), task_nodes)
    found = trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(conversations)


def test_trie_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_trie.prefix_trie(conversation_trie.conversation_paths(turns)).count() == 0


def test_plain_score_counts_every_token(spark):
    dice = random.Random(2)
    texts = [" ".join(dice.choices(["a", "b", "C", "rare%d" % i, "odd"], k=i)) for i in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (40, None), (40, "a a new new")], "doc_id bigint, text string")
    training = docs.where("doc_id % 2 = 0")
    tokens = [(doc, [*(text or "").lower().split(), None]) for doc, text in [*enumerate(texts), (40, None), (40, "a a new new")]]
    counts = Counter(token for doc, found in tokens if doc % 2 == 0 for token in found)
    size = sum(counts.values())
    want = sorted((doc, len(found), sum(counts[t] > 0 for t in found), size, round(sum(math.log10((counts[t] + 1) / (size + len(counts) + 1)) for t in found), 6)) for doc, found in tokens)
    # With a large share, only the most frequent words are sent to tasks and the others are joined.
    for share in (1e-7, 0.2):
        scored = suffix_model.score_texts(docs, training, share)
        assert sorted(map(tuple, scored.select("doc_id", "n_tokens", "n_known", "train_tokens", F.round("base_score", 6)).collect())) == want


def test_next_bytes_of_every_state_add_up_to_one(spark):
    docs = spark.createDataFrame([(i, "the cat sat on the mat and the hat " * (i % 3 + 1)) for i in range(50)], "doc_id bigint, text string")
    tree = suffix_model.learn_tree(suffix_model.count_corpus(docs), 1e-3)
    assert len(tree.depths) == suffix_model.CONTEXT + 1 and len(tree.depths[1].contexts)
    for past in (b"\n\n\n\n\n", b"n the", b"zzzzz", b"zz ca"):
        codes = [int.from_bytes(past + bytes([byte]), "big") for byte in range(256)]
        assert sum(10 ** tree.log_probability(suffix_model.np.array(codes))) == pytest.approx(1)


def test_scores_prefer_texts_like_the_corpus(spark, odd_docs):
    corpus = spark.createDataFrame([(i, "the cat sat on the mat and the dog sat on the log") for i in range(30)], "doc_id bigint, text string")
    texts = spark.createDataFrame([(0, "the dog sat on the mat"), (1, "tqe dxg szt ov jhe mqt")], "doc_id bigint, text string")
    like, unlike = (row.score for row in suffix_model.score_texts(texts, corpus).orderBy("doc_id").collect())
    assert like > unlike + 10
    scored = suffix_model.score_texts(odd_docs, corpus).collect()
    assert len(scored) == len(ODD_TEXTS) + 2 and all(row.score < 0 and row.base_score < 0 for row in scored)
    nothing = suffix_model.score_texts(texts, corpus.limit(0)).first()
    assert nothing.train_tokens == nothing.n_known == 0 and nothing.base_score == 0
