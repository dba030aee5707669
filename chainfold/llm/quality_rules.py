"""Quality rules: a decision list learned from labelled texts and run as one Spark expression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.llm.statistics import ratios, with_counts
from chainfold.llm.texts import labelled_sample, read_table


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = ratios()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], size: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule), np.ones(size, bool))


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, cuts: int, longest: int) -> Rule:
    """Add the condition of highest information gain until no good text is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < longest and (~bad & inside).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        best, best_gain = None, 1e-9
        for feature, values in table.items():
            seen = np.unique(values[inside])
            middles = (seen[1:] + seen[:-1]) / 2
            for threshold in np.unique(np.quantile(middles, np.linspace(0, 1, cuts), method="nearest")) if len(middles) else ():
                for above in (True, False):
                    hit = inside & Condition(feature, above, threshold).holds(table)
                    p1, n1 = (bad & hit).sum(), (~bad & hit).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0
                    if gain > best_gain:
                        best, best_gain = Condition(feature, above, float(threshold)), gain
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = _covered(rule, table, len(bad))
    p, n = (bad & hit).sum(), (~bad & hit).sum()
    return (p - n) / (p + n) if p + n else -1.0


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, cuts: int = 32, longest: int = 4, most: int = 12, seed: int = 7) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds of the rows, prune it on the rest, take away what it covers.

    Learning ends when a rule is right less often than ``min_precision`` on the pruning rows,
    when no low-quality row is left, or after ``most`` rules. Without rows there are no rules.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    rng = np.random.default_rng(seed)
    while len(rules) < most and (bad & left).sum() >= 3:
        growing = rng.random(len(bad)) < 2 / 3
        one, two = ({k: v[left & part] for k, v in table.items()} for part in (growing, ~growing))
        rule = _grow(one, bad[left & growing], cuts, longest)
        bad_two = bad[left & ~growing]
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: _worth(r, two, bad_two), default=())
        if not rule or (_worth(rule, two, bad_two) + 1) / 2 < min_precision:
            break
        rules.append(rule)
        left &= ~_covered(rule, table, len(bad))
    return rules


def rule_column(rules: list[Rule]) -> Column:
    """Text of the first rule that a row meets, or null: ordered conditions of one expression."""
    chain = F
    for rule in rules:
        chain = chain.when(reduce(Column.__and__, (c.column() for c in rule)), F.lit(" and ".join(map(str, rule))))
    return chain.otherwise(F.lit(None).cast("string")) if rules else F.lit(None).cast("string")


def apply_quality_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> DataFrame:
    """Counts and verdict of every document.

    A text fails the base rule with fewer than 10 words or with more than a fifth of its words in
    repeated windows; of the others, those that meet a learned rule are dropped. At most
    ``sample_rows`` labelled texts are learned from. Null and empty texts have counts of 0 and
    fail the base rule; repeated rows are judged alike, each on its own; other columns are ignored.
    Returns doc_id, the counts, base_failed, kept and rule (the learned rule met).
    """
    sample = labelled_sample(documents, labels, "quality", sample_rows).withColumn("label", F.col("label").cast("bigint"))
    rows = with_counts(sample, "label").select("label", *(c.alias(n) for n, c in ratios().items())).toPandas()
    rules = learn_rules({n: rows[n].to_numpy(float) for n in ratios()}, rows["label"].to_numpy() == 0)
    counted = with_counts(documents, "doc_id")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), rule_column(rules).alias("rule")
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and keep-or-drop verdict of every document."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
