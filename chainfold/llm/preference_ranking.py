"""Quality classifier: document scores learned from pairs of which one text is preferred."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.llm.statistics import COUNTED, counts_of, ratios, with_counts
from chainfold.llm.texts import fold, free_name, map_batches, read_table, text_results
from chainfold.operators.running import with_running_totals
from chainfold.session import output_root

SUMS = pa.schema([("place", pa.int64()), ("part", pa.float64())])


@dataclass(frozen=True)
class Ranking:
    """A linear score of the text ratios, and the score from which a text counts as good."""

    weights: dict[str, float]
    threshold: float

    def score(self, source: str = "") -> Column:
        """Chance that a text with the counts at ``source`` is good: 0.5 at the threshold, 0 without words."""
        total = sum((F.lit(w) * ratios(source)[name] for name, w in self.weights.items()), F.lit(-self.threshold))
        return F.when(F.col(f"{source}n_words") > 0, 1 / (1 + F.exp(-total))).otherwise(0.0)


def _labelled_ratios(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Label (whether the text is good) and ratios of every labelled text; rows without an id or a label take no part."""
    marked = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), (F.col("quality") == 1).alias("good")).where("doc_id is not null and good is not null")
    counted = with_counts(documents, "doc_id").select("doc_id", F.array(*ratios().values()).alias("x"))
    return counted.join(marked, "doc_id").checkpoint()


def _pairs(rows: DataFrame, good: int, poor: int, slice_rows: int = 500, least_partners: int = 50) -> DataFrame:
    """Groups of good and of poor texts that are paired with each other; every text is in at least one.

    Texts of the commoner kind are dealt into slices and those of the rarer kind into packs of bounded size,
    of which each slice gets one.
    """
    common, rare, n_common, n_rare = ("good", "poor", good, poor) if good >= poor else ("poor", "good", poor, good)
    slices = -(-n_common // slice_rows)
    packs = max(1, min(slices, n_rare // least_partners))
    is_common = F.col("good") if good >= poor else ~F.col("good")
    place = F.xxhash64("doc_id")
    sliced = rows.where(is_common).groupBy(F.pmod(place, F.lit(slices)).alias("slice")).agg(F.collect_list("x").alias(common))
    packed = rows.where(~is_common).groupBy(F.pmod(place, F.lit(packs)).alias("pack")).agg(F.collect_list("x").alias(rare))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = sliced.withColumn("pack", F.col("slice") % packs).join(packed, "pack")
    return met.select("good", "poor").repartition(min(parts, slices)).checkpoint()


def _newton_sums(pairs: DataFrame, weights: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Number of pairs, gradient and curvature of their logistic loss, summed over all of them."""
    width = len(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + width + width * width)
        for batch in batches:
            for good, poor in zip(batch["good"], batch["poor"], strict=True):
                better, worse = (np.asarray(side.values.flatten()).reshape(-1, width) / scale for side in (good, poor))
                for at in range(0, len(better), 20):
                    diff = (better[at : at + 20, None] - worse).reshape(-1, width)
                    p = 1 / (1 + np.exp(-np.clip(diff @ weights, -30, 30)))
                    curvature = (diff * (p * (1 - p))[:, None]).T @ diff
                    total += np.concatenate(([len(diff)], diff.T @ (p - 1), curvature.ravel()))
        yield pa.RecordBatch.from_pydict({"place": range(len(total)), "part": total}, schema=SUMS)

    sums = map_batches(pairs, run, SUMS).groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()
    return np.array([row["total"] for row in sums])


def _widest_gap(totals: DataFrame, poor: int, found: int) -> float:
    """A quantile of ``total``: the share below it is the share of poor texts, give or take a tenth, where the gap is widest."""
    low, high = max(1, int(0.9 * poor)), min(found - 1, int(1.1 * poor) + 1)
    counted = totals.groupBy("total").agg(F.count("*").alias("n"), F.first(F.lit(1)).alias("one"))
    ranked = with_running_totals(counted, [], ["total"], {"seen": "n", "place": "one"}).checkpoint()
    above = ranked.select((F.col("place") - 1).alias("place"), F.col("total").alias("next"))
    gaps = ranked.where(F.col("seen").between(low, high)).join(above, "place")
    widest = gaps.orderBy(F.desc(F.col("next") - F.col("total")), "total").select((F.col("total") + F.col("next")) / 2).first()
    return float((widest or ranked.where(F.col("seen") >= low).agg(F.min("total")).first())[0])


def fit_preferences(rows: DataFrame, penalty: float = 1e-3, steps: int = 30) -> tuple[np.ndarray, float]:
    """Bradley-Terry weights and threshold, from all ``rows`` of ratios ``x`` and whether the text is ``good``.

    Each pair holds a good and a poor text; the logistic loss of their feature difference is
    minimised by Newton steps. The threshold lies where :func:`_widest_gap` finds it. With labels of
    one kind only, every text gets that kind.
    """
    width = len(ratios())
    spreads = [F.stddev_pop(F.col("x")[k]) for k in range(width)]
    found, good, *spread = rows.agg(F.count("*"), F.count_if("good"), *spreads).first()
    if good in (0, found):
        return np.zeros(width), -1.0 if good == found else 1.0
    scale, w = np.array(spread) + 1e-9, np.zeros(width)
    pairs = _pairs(rows, good, found - good)
    for _ in range(steps):
        sums = _newton_sums(pairs, w, scale)
        gradient = sums[1 : width + 1] / sums[0] + penalty * w
        step = np.linalg.solve(sums[width + 1 :].reshape(width, width) / sums[0] + penalty * np.eye(width), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    # Sums differ in their last digits with the order of the rows; rounded weights don't.
    weights = np.array([float(f"{v:.6g}") for v in w / scale])
    totals = rows.select(sum((F.lit(float(v)) * F.col("x")[k] for k, v in enumerate(weights)), F.lit(0.0)).alias("total"))
    return weights, _widest_gap(totals, found - good, found)


def learn_ranking(documents: DataFrame, labels: DataFrame) -> Ranking:
    """Fit a ranking to all labelled texts."""
    output_root(documents.sparkSession)  # makes sure a checkpoint directory exists
    weights, threshold = fit_preferences(_labelled_ratios(documents, labels))
    return Ranking(dict(zip(ratios(), map(float, weights), strict=True)), threshold)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document.

    Null and empty texts get 0; repeated rows are scored alike.
    Labels are the rows of ``labels`` with ids and values; hold rows out by filtering them.
    """
    ranking = learn_ranking(documents, labels)
    return with_counts(documents, "doc_id").select("doc_id", ranking.score().alias("score"))


def keep_good_texts(documents: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score at least ``least_score``."""
    name = free_name(documents, "counts")
    score = learn_ranking(documents, labels).score(f"{name}.")
    counts = text_results(documents.sparkSession, counts_of, COUNTED)
    return documents.withColumn(name, counts).where(score >= least_score).drop(name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of the learning."""
    labels = read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = score_quality(read_table(spark, data_dir, "documents"), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
