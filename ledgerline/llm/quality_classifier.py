"""Document quality as a sparse ensemble of rules over text statistics.

1. Statistics of each text are column expressions.
2. Shallow decision trees are grown on labelled documents; every path from a
   root to a node becomes a rule, a conjunction of bounds on statistics.
3. A logistic regression with an L1 penalty weighs the rules and drops most.
4. What remains is compiled into one column expression, so scoring a corpus
   is a plain scan without models or Python in the tasks.

Only the fit uses a bounded sample of labelled documents
(``RuleSettings.most_labelled``); scoring covers every text in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.quality_rules import SYMBOLS
from ledgerline.llm.text import UPPER, let, lines, words

FEATURES = ["log_words", "word_chars", "distinct_words", "echoed_words", "marks", "capitals", "letters_only", "line_words", "repeated_lines"]


@dataclass(frozen=True)
class RuleSettings:
    most_labelled: int = 20_000
    trees: int = 24
    depth: int = 3
    penalty: float = 0.001
    fold_count: int = 4
    held_out_fold: int = 2


def text_features(text: Column) -> Column:
    """An array of the statistics named in ``FEATURES``; zeros for a text without words."""
    whole = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(whole), F.lit(1)).cast("double")

    def features(w: Column) -> Column:
        n = F.greatest(F.size(w), F.lit(1)).cast("double")
        echoed = F.size(F.filter(w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False))))
        repeated = let(lines(text), lambda x: (F.size(x) - F.size(F.array_distinct(x))) / F.size(x))
        return F.array(
            F.log1p(F.size(w).cast("double")),
            F.length(F.array_join(w, "")) / n,
            F.size(F.array_distinct(w)) / n,
            echoed / n,
            1 - F.length(F.translate(whole, SYMBOLS + "!", "")) / chars,
            1 - F.length(F.translate(whole, UPPER, "")) / chars,
            F.size(F.filter(w, lambda x: ~x.rlike(r"[!-/:-@\[-`{-~]"))) / n,
            F.log1p(n / F.size(lines(text))),
            repeated,
        )

    return let(words(text), features)


def is_held_out(doc_id: Column, settings: RuleSettings) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % settings.fold_count == settings.held_out_fold


def tree_rules(node, path: tuple = ()) -> list[tuple]:
    """The conjunctions of bounds that lead to each node below ``node``: (feature, above, threshold)."""
    rules = [path] if path else []
    if node.subtreeDepth() == 0:
        return rules
    split = node.split()
    bound = (split.featureIndex(), split.threshold())
    return rules + tree_rules(node.leftChild(), (*path, (bound[0], False, bound[1]))) + tree_rules(node.rightChild(), (*path, (bound[0], True, bound[1])))


def rule_holds(features: Column, rule: tuple) -> Column:
    bounds = [features[k] > limit if above else features[k] <= limit for k, above, limit in rule]
    return F.when(reduce(and_, bounds), 1.0).otherwise(0.0)


def fit_rules(labelled: DataFrame, settings: RuleSettings) -> tuple[float, list[tuple[float, tuple]]]:
    """Intercept and weighted rules from rows of ``features`` (array) and ``label`` (0 or 1)."""
    rows = labelled.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"), F.col("features").alias("raw")).persist()
    forest = RandomForestClassifier(numTrees=settings.trees, maxDepth=settings.depth, featureSubsetStrategy="onethird", seed=7).fit(rows)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"))))
    if not rules:
        rows.unpersist()
        return 0.0, []
    held = F.array(*[rule_holds(F.col("raw"), rule) for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=settings.penalty, maxIter=60).fit(rows.select(array_to_vector(held).alias("features"), "label"))
    rows.unpersist()
    weights = lasso.coefficients.toArray()
    return float(lasso.intercept), [(float(w), rule) for w, rule in zip(weights, rules, strict=True) if w]


def quality_score(docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()) -> Column:
    """The compiled score, a function of the column ``text``, learned from the labelled rows of ``docs``."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("label"))
    sample = known.where(~is_held_out(F.col("doc_id"), settings)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.most_labelled)
    # At most most_labelled rows of two numbers, so they can go to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(text_features(F.col("text")).alias("features"), "label").persist()
    n, good = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or good in (0, n):
        labelled.unpersist()
        return F.lit(good / n if n else 0.5)
    intercept, rules = fit_rules(labelled, settings)
    labelled.unpersist()
    total = lambda f: sum((rule_holds(f, rule) * weight for weight, rule in rules), F.lit(intercept))
    return let(text_features(F.col("text")), lambda f: 1 / (1 + F.exp(-total(f))))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, settings: RuleSettings = RuleSettings()) -> DataFrame:
    """A quality score between 0 and 1 for each row of ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``quality``) marks some documents as good (1) or not
    (0).  Documents of the held-out fold are never learned from; a document
    with contradicting labels counts as good, and null labels are left out.  If the labels show only one
    class, or none, every document scores its share of good ones, or 0.5.

    Null and empty texts are scored like any other, and every row gives one
    row.  Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    score = quality_score(docs, labels, settings)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id"), settings).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
