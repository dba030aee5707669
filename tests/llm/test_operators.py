"""Corpus operators against brute force, exact round trips and held-out labels, on rows invented here."""

from __future__ import annotations

import math
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainfold.llm import (
    bpe_chunks,
    components,
    language_network,
    near_duplicates,
    packing,
    preference_ranking,
    pseudonyms,
    quality_rules,
    statistics,
    texts,
    toxicity,
    url_rules,
    vector_search,
)

WORDS = "river stone light garden winter market paper silver window morning travel signal forest engine copper".split()
ODD_TEXTS = [None, "", " \n\t", "one", "one", "é ☃ 字", "x" * 50_000, "a b c\n" * 3000]
TEXTS = "doc_id bigint, text string, lang string, n_words string"


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids, empty and long texts, repeated rows and a column named like a result."""
    rows = [(i, text, "en", "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "one", None, None), (3, "one", "en", "x")]
    return spark.createDataFrame(rows, TEXTS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(200)] + [(None, 1, 1), (5, None, None)], "doc_id bigint, quality int, toxic int")


@pytest.fixture(scope="module")
def labelled_docs(spark):
    """Even ids are poor and toxic: made-up insults and symbols after every word."""
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "$$$ ") + " blorkface blorkhead", "en", "x") for i in range(200)]
    return spark.createDataFrame(rows, TEXTS)


def test_counts_of_a_text():
    text = "a b c d e f\na b c d e g\na b c d e f\n\n# x!"
    counts = dict(zip(statistics.COUNTS, statistics.count_text(text), strict=True))
    assert (counts["n_words"], counts["n_symbols"], counts["n_dup_lines"], counts["n_repeat_words"]) == (20, 1, 1, 17)
    assert counts["word_chars"] == len(re.sub(r"[\x20\x09-\x0D]", "", text))


def test_quality_operators_learn_and_keep_every_row(labelled_docs, labels, odd_docs):
    judged = quality_rules.apply_quality_rules(labelled_docs, labels).collect()
    assert all(row.kept == (row.doc_id % 2 == 1) for row in judged if not row.base_failed)
    scores = preference_ranking.score_quality(labelled_docs, labels.where("doc_id < 100 or doc_id is null")).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 2 == 1) for row in scores)
    assert quality_rules.apply_quality_rules(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert preference_ranking.score_quality(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert preference_ranking.keep_good_texts(labelled_docs, labels).columns == labelled_docs.columns


def test_toxicity_finds_held_out_texts(labelled_docs, labels, odd_docs):
    index = toxicity.learn_examples(labelled_docs, labels.where("doc_id < 100"))
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(labelled_docs, index).collect()}
    assert all((score >= 0.3) == (i % 2 == 0) for i, score in scores.items())
    assert toxicity.score_toxicity(odd_docs, index).count() == odd_docs.count()


def test_toxicity_finds_insults_of_few_examples(spark):
    """A made-up insult in 3 of 300 examples, as in a language with few texts."""
    rows = [(i, prose(i, 30) + (" zwirbeldok" if i in (7, 77, 177, 400, 401) else " blorkface" if i % 10 == 0 else ""), "en", "x") for i in range(420)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0 or i in (7, 77, 177))) for i in range(300)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame(rows, TEXTS)
    found = {row.doc_id: row for row in toxicity.score_toxicity(docs, toxicity.learn_examples(docs, labels)).where("doc_id >= 300").collect()}
    assert {7, 77, 177} <= set(found[401].evidence)
    assert all((row.score >= 0.3) == (i % 10 == 0 or i == 401) for i, row in found.items())
    assert all(row.evidence for row in found.values())


def test_nearest_examples_equal_a_full_scan():
    """Made-up terms, from ones in nearly every example to ones in a single example, and copies."""
    rng = random.Random(4)

    def counts() -> dict[str, int]:
        return {f"t{int(900 * rng.random() ** 4)}": rng.randint(1, 4) for _ in range(rng.randint(1, 40))}

    examples = [counts() for _ in range(700)]
    examples += examples[:30]
    sizes, terms = np.array([len(x) for x in examples]), pa.array([term for x in examples for term in x])
    ids, labels = np.arange(len(examples)), np.array([float("t0" in x) for x in examples])
    index = toxicity.build_index(ids, labels, sizes, terms, np.array([n for x in examples for n in x.values()]))
    assert sorted(index.ids) == list(ids) and (labels[index.ids] == index.labels).all()
    held = [dict(zip(*index.vector(x), strict=True)) for x in examples]
    queries = [counts() for _ in range(60)] + examples[:5] + [{}, {"unknown": 1}]
    found = index.nearest([index.vector(x) for x in queries], 5)
    for query, near in zip(queries, found, strict=True):
        asked = dict(zip(*index.vector(query), strict=True))
        exact = np.array([sum(w * asked.get(term, 0.0) for term, w in x.items()) for x in held])
        best = np.sort(exact[exact > 0])[::-1][:5]
        assert np.allclose([cosine for cosine, _ in near], best, atol=2e-5)
        assert np.allclose([exact[index.ids[number]] for _, number in near], best, atol=2e-5)
    assert index.ids[found[60][0][1]] == 0 and index.ids[found[60][1][1]] == 700


def test_terms_cover_whole_texts():
    word = "\u5b57\u6f22" * 40
    assert "".join(toxicity.count_terms("Zwirbeldok 7 ab")) == "zwirbeldokab"
    assert sum(len(term) * n for term, n in toxicity.count_terms(word).items()) == len(word)


def test_url_verdicts_equal_sql(spark):
    urls = [None, "", "no scheme", "http://NET/", "http://a.net", "http://a.example.net/en/x?y", "https://example.com/de/1#z", "ftp://x.org/fr/", "http://notnet.com/", "http://subnet/", "http://a.net/\né", "x://y://z.net/"]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id bigint, url string, host string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = sorted(map(tuple, url_rules.filter_urls(pages, rules).collect()))
    with duckdb.connect() as db:
        db.execute("create table pages (page_id bigint, url varchar)")
        db.executemany("insert into pages values (?, ?)", list(enumerate(urls)))
        assert found == sorted(db.sql(url_rules.VERDICTS_SQL).fetchall())
    assert url_rules.filter_urls(pages.unionAll(pages), rules).count() == 2 * len(urls)
    assert url_rules.filter_urls(pages.limit(0), rules).count() == 0


def brute_components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = set(zip(*(words[k:] for k in range(width)), strict=False)) if len(words) >= width else {tuple(words)} if words else set()
    found = {i: i for i in texts}
    for _ in texts:
        before = dict(found)
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return found
    return found


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, odd_docs, width, percent):
    rng, texts = random.Random(8), {}
    for family in range(12):
        words = prose(family, rng.choice((4, 12, 40, 150))).split()
        for copy in range(6):
            edited = [w if rng.random() > 0.012 * copy else rng.choice(WORDS) for w in words]
            texts[10 * family + copy] = " ".join(edited)
    texts |= {900: None, 901: "", 902: "one", 903: "ONE"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {row.doc_id: row.component_id for row in near_duplicates.link_texts(docs, width, percent).collect()}
    assert found == brute_components(texts, width, percent)
    assert near_duplicates.link_texts(odd_docs, width, percent).count() == odd_docs.count()
    assert near_duplicates.link_texts(docs.limit(0), width, percent).count() == 0
    assert near_duplicates.keep_one_of_each_group(docs.unionAll(docs), width, percent).count() == len(set(found.values()))


def test_quality_is_learned_from_every_labelled_text(spark):
    ids = spark.range(12_000).withColumnRenamed("id", "doc_id")
    poor = ids.orderBy(F.desc(F.xxhash64("doc_id"))).first().doc_id
    is_poor = F.col("doc_id") == poor
    docs = ids.select("doc_id", F.when(is_poor, "# what !!! # # !!! #").otherwise(F.concat(F.lit("plain words about number "), "doc_id")).alias("text"))
    scores = preference_ranking.score_quality(docs, ids.select("doc_id", F.when(is_poor, 0).otherwise(1).alias("quality")))
    assert [row.doc_id for row in scores.where("score < 0.5").collect()] == [poor]


def test_passages_of_many_texts_bring_few_of_them_together(spark):
    own = [prose(100 + i, 90).split() for i in range(300)]
    texts = [(i, " ".join(words[:60] + prose(i % 30, 20).split() + words[60:])) for i, words in enumerate(own)]
    met = near_duplicates._meetings(near_duplicates._sketch_texts(spark.createDataFrame(texts, "doc_id bigint, text string"), 5, 80))
    assert met.count() < 10


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 3)], "a bigint, b bigint")
    assert {row.node: row.component for row in components.connected_components(chain).collect()} == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_pseudonyms_keep_format_and_links():
    # Made-up personal data.
    text = "card 4111 1111 1111 1111, born 1980-02-29, mail jo.doe@mail.example.com, ip 10.1.2.3, 4111111111111112 stays"
    found, count = pseudonyms.pseudonymise(text, b"k")
    assert count == 4 and "4111111111111112 stays" in found
    card = re.search(r"(\d{4} ){3}\d{4}", found)[0].replace(" ", "")
    assert card != "4" + "1" * 15 and pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.pseudonymise("x " + text, b"k")[0] == "x " + found
    assert sorted(pseudonyms.permute(i, 365, b"k") for i in range(365)) == list(range(365))


@pytest.mark.parametrize(
    "value",
    # Made-up personal data.
    ["+14155550123", "4155550123", "+44 20 7946 0958", "+33 1 23 45 67 89", "+86 138 1234 5678", "+49 (0)30/123456", "+1 (415) 555-0123", "12/31/1999", "31/12/1999", "DE89 3704 0044 0532 0130 00", "BE68 5390 0754 7034", "GB82WEST12345698765432"],
)
def test_pseudonyms_of_every_written_form(value):
    found, count = pseudonyms.pseudonymise(f"a {value} EUR, b", b"k")
    fresh = found[2:-7]
    assert count == 1 and found == f"a {fresh} EUR, b" and fresh != value
    assert re.sub("[0-9]", "9", re.sub("[A-Z]", "A", fresh)) == re.sub("[0-9]", "9", re.sub("[A-Z]", "A", value))
    assert all(a != b for a, b in zip(re.findall("[0-9]{4,}", value)[-1:], re.findall("[0-9]{4,}", fresh)[-1:], strict=True))


@pytest.mark.parametrize("text", ["population 8419600", "order 1234567", "epoch 1546300800", "3.1415926", "pages 100-2000", "3.14159265358", "recall 1234567"])
def test_ordinary_numbers_stay(text):
    assert pseudonyms.pseudonymise(text, b"k") == (text, 0)


@pytest.mark.parametrize("text", ["call 555-0123", "Tel.: 5550123", "(415) 555-0123", "415-555-0123"])
def test_announced_and_grouped_phones_change(text):
    # Made-up numbers.
    found, count = pseudonyms.pseudonymise(text, b"k")
    assert count == 1 and found != text and re.sub("[0-9]", "9", found) == re.sub("[0-9]", "9", text)


def test_pseudonyms_of_dates_and_accounts_fit_together():
    # Made-up personal data.
    month_first = {pseudonyms.pseudonymise(f"12/{day}/1999", b"k")[0] for day in range(13, 32)}
    assert len(month_first) == 19 and all(int(text[:2]) <= 12 < int(text[3:5]) for text in month_first)
    spaced, compact = (pseudonyms.pseudonymise(text, b"k")[0] for text in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000"))
    assert spaced.replace(" ", "") == compact
    assert pseudonyms.pseudonymise("AB12 4111 1111 1111 1111", b"k")[1] == 1


def test_samples_are_the_smallest_hashes(spark):
    rows = spark.range(5000).select((F.col("id") % 4000).alias("id"))
    want = rows.orderBy(F.xxhash64("id"), "id").limit(300).collect()
    assert texts.chosen_by_hash(rows, "id", 300).collect() == want
    assert texts.chosen_by_hash(rows, "id", 9000).count() == 5000


def test_an_empty_vector_has_products_of_zero(spark):
    vectors = spark.createDataFrame([(0, []), (1, [0.5]), (2, [0.25, 1.0])], "vec_id bigint, embedding array<double>")
    found = vector_search.top_scores(vectors, F.col("vec_id") == 0).collect()
    assert sorted((row.vec_id, row.score) for row in found) == [(1, 0), (2, 0)]


def test_filters_keep_columns_named_like_their_own(labelled_docs, labels):
    docs = labelled_docs.withColumn("counts", F.lit(1)).withColumn("Language", F.lit("kept")).withColumn("_counts", F.lit(2))
    network = language_network.train_network(["river", "fluss"] * 5, ["en", "de"] * 5)
    for kept in (preference_ranking.keep_good_texts(docs, labels), language_network.keep_known_languages(docs, network, 0.0)):
        row = kept.first()
        assert kept.columns == docs.columns and (row["counts"], row["Language"], row["_counts"]) == (1, "kept", 2)


def test_numerals_are_no_letters():
    network = language_network.train_network(["river", "fluss"] * 5 + ["x" * 70], ["en", "de"] * 5 + ["en"])
    assert network.identify(["\u00bd \u00b2 \u2462", "12", None])[0] == ["und"] * 3
    assert network.identify(["m\u00b2"])[0] != ["und"]


def test_language_gradients_and_held_out_words(odd_docs):
    network = language_network.new_network(["a", "b"], 3, 1)
    for direction in (network.forward, network.backward):
        direction.inputs, direction.states = direction.inputs.astype(float), direction.states.astype(float)
    steps, labels = np.array([[97, 98], [99, 97], [100, 101]]), np.array([0, 1])

    def loss() -> float:
        return -float(network.label(steps)[0][:, [0, 1], labels].mean())

    for weights, gradient in zip(network.weights(), network.gradients(steps, labels), strict=True):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[place] += 1e-2
        above = loss()
        weights[place] -= 2e-2
        below = loss()
        weights[place] += 1e-2
        assert math.isclose((above - below) / 2e-2, gradient[place], rel_tol=0.05, abs_tol=1e-4)
    rng = random.Random(2)
    words = [("".join(rng.choices(letters, k=6)), letters[0]) for letters in ("abcde", "vwxyz") for _ in range(300)]
    trained = language_network.train_network([w for w, _ in words], [name for _, name in words], passes=2)
    assert trained.identify(["edcba dabce", "zyxw vv", "123", None])[0] == ["a", "v", "und", "und"]
    assert language_network.identify_languages(odd_docs, trained).count() == odd_docs.count()


def test_vector_blocks_are_not_broadcast(spark):
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id") / 7, F.lit(-0.5)).alias("embedding"))
    found = vector_search.top_scores(vectors, F.col("vec_id") % 50 == 0, block_rows=16)
    assert len(found.collect()) == 20
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_top_scores_equal_sql(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(160)] + [(200, None), (250, [1.0, None]), (300, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = sorted(map(tuple, vector_search.top_scores(vectors, F.col("vec_id") % 50 == 0, block_rows=16).collect()))
    dealt = vector_search.top_scores(vectors.repartition(7), F.col("vec_id") % 2 == 0, block_rows=16, query_rows=20)
    assert dealt.count() == 5 * 80
    with duckdb.connect() as db:
        db.execute("create table embeddings (vec_id bigint, embedding float[])")
        db.executemany("insert into embeddings values (?, ?)", rows)
        assert found == sorted(db.sql(vector_search.TOP_SCORES_SQL).fetchall())
    assert vector_search.top_scores(vectors.limit(0), F.lit(True)).count() == 0


def test_encoders_equal_the_tokenizers_library():
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(3)
    parts = [*"aé's  \n\t字9.!?ÀßΣİ", "<|endoftext|>", " the", "don't", " é", "\u00a0", "\u0301", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(3000)]
    chunks = bpe_chunks.ChunkEncoder(f"{folder}/byte_bpe_50k.json", mean_bytes=16)
    words = packing.WordEncoder(f"{folder}/word_bpe_49k.json", kept_words=500)
    for encoder, name in ((chunks, "byte_bpe_50k.json"), (words, "word_bpe_49k.json")):
        plain = Tokenizer.from_file(f"{folder}/{name}")
        assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [chunks.decode(chunks.encode(t)) for t in texts] == texts


def test_packing_is_whole_and_tight(odd_docs):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rows = packing.pack_texts(odd_docs, path, capacity=64, lot=40).toPandas()
    assert (rows.groupby("sequence_id")["length"].sum() <= 64).all()
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 1
    assert (rows["piece"] == 0).sum() == odd_docs.count()
    assert packing.pack_texts(odd_docs.limit(0), path).count() == 0
