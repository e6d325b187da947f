"""Quality rules for texts: a decision list learned from labelled statistics, applied as one Spark expression.

Rules are learned by sequential covering.  Each rule is a conjunction of thresholds on readable statistics,
grown condition by condition on two thirds of the labelled texts and then pruned on the rest; the texts it
covers are set aside before the next rule is learned.  The finished list becomes an ordered ``CASE``
expression, so every text is judged inside Spark, whole, without Python.

Null and blank texts have no words and fail, a table without labels gives an empty list, rows that repeat an
id are judged each by its own text, and other columns of the table are never read.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm.learning import held_out
from feedwright.llm.text_statistics import statistics

#: Most labelled texts of each label that rules are learned from, chosen by a hash of their id.
PER_LABEL = 4000
#: A rule must be right on this share of the texts it covers, in both parts of the labelled texts.
PRECISION = 0.9
#: A rule must cover so many low-quality texts of the part that it is grown on.
SUPPORT = 5
LONGEST_RULE, MOST_RULES = 4, 12

#: Texts fail without any learned rule if they have fewer words, or a larger percentage of repeated ones.
LEAST_WORDS, MOST_REPEATED = 20, 30


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def holds(self, values: dict[str, float]) -> bool:
        return values[self.measure] >= self.threshold if self.at_least else values[self.measure] <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Example:
    values: dict[str, float]
    low: bool
    #: How many texts of the table this one stands for.
    weight: float = 1.0


def measures(counts: Column) -> dict[str, Column]:
    """What conditions test, from the counts of ``text_statistics.statistics``; 0 where there are no words."""
    def share(part: str, whole: str, scale: int = 100) -> Column:
        return F.coalesce(counts[part] * F.lit(scale) / F.nullif(counts[whole], F.lit(0)), F.lit(0.0))

    return {
        "words": counts["n_words"].cast("double"),
        "letters per word": share("word_chars", "n_words", 1),
        "symbols per 100 words": share("n_symbols", "n_words"),
        "repeated lines per 100 words": share("n_dup_lines", "n_words"),
        "repeated words per 100": share("n_repeat_words", "n_words"),
        "capitals per 100 letters": share("n_capitals", "word_chars"),
    }


# -- learning ---------------------------------------------------------------

def _weights(examples: list[Example]) -> tuple[float, float]:
    """Weight of the low-quality and of the other examples."""
    low = sum(e.weight for e in examples if e.low)
    return low, sum(e.weight for e in examples) - low


def _precision(rule: list[Condition], examples: list[Example]) -> tuple[float, float]:
    """The share of low-quality texts among those that ``rule`` covers, and their weight."""
    low, other = _weights([e for e in examples if all(c.holds(e.values) for c in rule)])
    return (low / (low + other) if low else 0.0), low


def best_condition(examples: list[Example]) -> Condition | None:
    """The threshold that tells most about low quality: the largest information gain over what it covers."""
    low, other = _weights(examples)
    if not low or not other:
        return None
    before, best, found = log2(low / (low + other)), 0.0, None
    for measure in examples[0].values:
        ordered = sorted(examples, key=lambda e: e.values[measure])
        below, others_below = 0.0, 0.0
        for here, after in pairwise(ordered):
            below, others_below = below + here.weight * here.low, others_below + here.weight * (not here.low)
            if here.values[measure] == after.values[measure]:
                continue
            middle = (here.values[measure] + after.values[measure]) / 2
            for at_least, p, n in ((False, below, others_below), (True, low - below, other - others_below)):
                gain = p * (log2(p / (p + n)) - before) if p > 1e-9 else 0.0
                if gain > best + 1e-9:
                    best, found = gain, Condition(measure, at_least, middle)
    return found


def grow(examples: list[Example]) -> list[Condition]:
    """Add conditions until only low-quality texts are covered or none helps."""
    rule: list[Condition] = []
    while len(rule) < LONGEST_RULE and (condition := best_condition(examples)):
        rule.append(condition)
        examples = [e for e in examples if condition.holds(e.values)]
    return rule


def prune(rule: list[Condition], examples: list[Example]) -> list[Condition]:
    """The shortest beginning of ``rule`` that is worth most on texts it was not grown on."""
    def worth(size: int) -> tuple[float, int]:
        share, low = _precision(rule[:size], examples)
        return (2 * share - 1 if low else -1.0), -size

    return rule[:max(range(1, len(rule) + 1), key=worth)]


def learn(examples: list[Example]) -> list[list[Condition]]:
    """Rules for low quality, in the order in which they apply."""
    growing = [e for i, e in enumerate(examples) if i % 3]
    pruning = examples[::3]
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES and (rule := grow(growing)):
        rule = prune(rule, pruning)
        covered = sum(e.low and all(c.holds(e.values) for c in rule) for e in growing)
        if covered < SUPPORT or min(_precision(rule, part)[0] for part in (growing, pruning)) < PRECISION:
            break
        rules.append(rule)
        growing, pruning = ([e for e in part if not all(c.holds(e.values) for c in rule)] for part in (growing, pruning))
    return rules


def learn_on(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> list[list[Condition]]:
    """Learn rules from the texts of ``docs`` that ``labels`` (``doc_id``, ``quality`` 0 or 1) judges.

    Held-out documents are left out.  At most ``per_label`` texts of each label are measured in Spark, and
    only their statistics reach the driver.
    """
    usable = labels.filter(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    sizes = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    chosen = [usable.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for q in (0, 1)]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))
    counts = (docs.select("doc_id", "text").join(picked, "doc_id").dropDuplicates(["doc_id", "quality"])
              .select("doc_id", "quality", statistics(F.col("text")).alias("counts")))
    rows = counts.select("doc_id", "quality", F.struct(*[v.alias(k) for k, v in measures(F.col("counts")).items()]).alias("values")).collect()
    taken = {q: sum(r["quality"] == q for r in rows) for q in (0, 1)}
    rows.sort(key=lambda r: (r["doc_id"], r["quality"]))
    return learn([Example(r["values"].asDict(), r["quality"] == 0, sizes[r["quality"]] / taken[r["quality"]]) for r in rows])


# -- judging ------------------------------------------------------------------

def first_rule(rules: list[list[Condition]], values: dict[str, Column]) -> Column:
    """The number, from 1, of the first of ``rules`` that holds; null if none does."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        tests = [values[c.measure] >= F.lit(c.threshold) if c.at_least else values[c.measure] <= F.lit(c.threshold) for c in rule]
        holds = tests[0]
        for test in tests[1:]:
            holds &= test
        verdict = F.when(holds, F.lit(number)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Every document's counts and verdict: ``base_failed``, ``rule`` (the first that rejects it) and ``kept``."""
    measured = docs.select("doc_id", statistics(F.col("text")).alias("counts"))
    counts = F.col("counts")
    base = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
    judged = measured.select("doc_id", "counts", base.alias("base_failed"), first_rule(rules, measures(counts)).alias("rule"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[counts[n].alias(n) for n in names], "base_failed", "rule",
                         (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by rules learned from the table ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, learn_on(docs, read_table(spark, data_dir, "labels")))
