"""Text quality scores from a sparse ensemble of rules.

Shallow trees over statistics of the text split good documents from bad ones;
every path from a tree's root is a rule, a conjunction of bounds.  A logistic
regression with an L1 penalty weighs the rules and leaves few of them.  These
become one Spark column expression over the statistics, which scores any
number of documents without Python, and which a person can read.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ("log_chars", "log_words", "word_length", "upper_share", "symbol_share", "digit_share", "mark_share",
              "distinct_share", "top_word_share", "line_repeat_share", "sentence_length")
_UPPER = re.compile(r"[^\W\d_a-zß-öø-ÿ]")
_SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()-]")
_MARK = re.compile(r"[!?]")
_DIGIT = re.compile(r"[0-9]")
_STOP = re.compile(r"[.!?]")


def _matches(pattern: re.Pattern, text: str) -> int:
    return len(text) - len(pattern.sub("", text)) if pattern.search(text) else 0


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a whole text; zeros if it is null or blank."""
    words = (text or "").split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, counts = len(text), Counter(words)
    lines = [line for line in text.split("\n") if line]
    return (math.log(n), math.log(len(words)), n / len(words), _matches(_UPPER, text) / n,
            _matches(_SYMBOL, text) / n, _matches(_DIGIT, text) / n, _matches(_MARK, text) / n,
            len(counts) / len(words), max(counts.values()) / len(words), 1 - len(set(lines)) / len(lines),
            len(words) / (1 + _matches(_STOP, text)))


def statistics(text: Column) -> Column:
    """A struct of ``STATISTICS``."""
    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype=float)

    return measure(text)


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of bounds: (statistic, at most?, bound)."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        holds = F.lit(True)
        for name, at_most, bound in self.bounds:
            holds &= (F.col(name) <= bound) if at_most else (F.col(name) > bound)
        return holds.cast("double")


def tree_rules(description: str, names: tuple[str, ...] = STATISTICS) -> set[Rule]:
    """All root-to-node paths in the printed form of a tree ensemble."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(m[2])], m[3] == "<=", float(m[4]))))
            rules.add(Rule(tuple(sorted(bound for _, bound in path))))
        elif re.match(r" *Tree ", line):
            path = []
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept, on the log-odds scale."""

    weights: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self) -> Column:
        """Probability of the good label, over columns named as in ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total += rule.column() * weight
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, *, label_col: str = "label", trees: int = 12, depth: int = 3,
              penalty: float = 0.001, seed: int = 7) -> RuleEnsemble:
    """Fit on all labelled rows: columns of ``STATISTICS`` and a label of 0 or 1.

    With no rows, or rows of one label only, the ensemble has no rules and
    gives the (smoothed) share of good rows.
    """
    n, good = labelled.agg(F.count(label_col), F.coalesce(F.sum(label_col), F.lit(0))).first()
    base = math.log((good + 1) / (n - good + 1))
    if not good or good == n:
        return RuleEnsemble((), base)
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol=label_col, numTrees=trees, maxDepth=depth,
                                    seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return RuleEnsemble((), base)
    held = labelled.select(label_col, *[rule.column().alias(f"r{i}") for i, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="rules").transform(held).select(label_col, "rules")
    model = LogisticRegression(featuresCol="rules", labelCol=label_col, elasticNetParam=1.0, regParam=penalty,
                               maxIter=60, standardization=False).fit(held)
    weights = tuple((rule, float(w)) for rule, w in zip(rules, model.coefficients.toArray()) if w)
    return RuleEnsemble(weights, float(model.intercept))
