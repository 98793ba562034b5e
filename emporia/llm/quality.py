"""Text quality by a sparse rule ensemble.

Shallow trees over text statistics suggest conjunctive rules such as "many
capitals and few distinct words"; a lasso logistic regression keeps the few
that matter. The result is a plain Spark column expression, so scoring a
corpus needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.text import DRAWS, SPACED_WORD, columns_beside, let
from emporia.session import materialize

STATISTICS = ["words", "word_chars", "capitals", "symbols", "digits", "bars", "distinct", "line_words"]


def statistics(text: Column) -> Column:
    """A struct of shares and means that describe a whole text; all 0 for null or empty."""
    whole = F.coalesce(text, F.lit(""))

    def measure(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1))
        chars = F.greatest(F.length(whole), F.lit(1))
        share = {
            "words": F.log1p(F.size(words).cast("double")),
            "word_chars": chars / n,
            "capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")) / chars,
            "symbols": F.regexp_count(whole, F.lit(r"[^\p{L}\p{N}\s.,|]")) / chars,
            "digits": F.regexp_count(whole, F.lit(r"[0-9]")) / chars,
            "bars": (F.length(whole) - F.length(F.replace(whole, F.lit("|"), F.lit("")))) / n,
            "distinct": F.size(F.array_distinct(words)) / n,
            "line_words": n / (1 + F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit("")))),
        }
        return F.struct(*[F.coalesce(share[k].cast("double"), F.lit(0.0)).alias(k) for k in STATISTICS])
    return let(F.regexp_extract_all(whole, F.lit(SPACED_WORD), F.lit(0)), measure)


Rule = tuple[tuple[str, bool, float], ...]


@dataclass
class RuleEnsemble:
    """Logistic weights over rules; a rule is a set of (statistic, is above, threshold)."""

    bias: float
    rules: dict[Rule, float] = field(default_factory=dict)

    def score(self, stats: str) -> Column:
        """Probability of good quality from the struct column ``stats``."""
        total = " + ".join([repr(self.bias), *[f"{w!r} * {_holds(rule, stats)}" for rule, w in self.rules.items()]])
        return F.expr(f"1D / (1D + exp(-({total})))")


def _holds(rule: Rule, stats: str) -> str:
    """SQL for 1 if all conditions hold, else 0."""
    return "CAST(" + " AND ".join(f"{stats}.{name} {'>' if above else '<='} {threshold!r}D"
                                  for name, above, threshold in rule) + " AS INT)"


def _tree_rules(node, path: Rule = ()) -> set[Rule]:
    """The conditions that lead to each node below the root."""
    found = {path} if path else set()
    if node.subtreeDepth() == 0:
        return found
    split = node.split()
    name, threshold = STATISTICS[split.featureIndex()], float(split.threshold())
    return (found | _tree_rules(node.leftChild(), (*path, (name, False, threshold)))
            | _tree_rules(node.rightChild(), (*path, (name, True, threshold))))


def train(labelled: DataFrame, most_rows: int = 20_000, trees: int = 10, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn from ``labelled`` (doc_id, stats, quality), on about ``most_rows`` rows chosen by a hash of the id.

    Rows without a quality teach nothing. With one class only, or none, every
    text gets that class's smoothed share.
    """
    rows = materialize(labelled.where("quality is not null").select("doc_id", "stats", F.col("quality").cast("double").alias("label")))
    n = rows.count()
    share = min(1.0, most_rows / max(1, n))
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(DRAWS)) < int(share * DRAWS))
    flat = materialize(drawn.select("label", "stats", "stats.*"))
    seen = flat.agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("good")).first()
    prior = F.log((F.lit(seen.good) + 1) / (F.lit(seen.n - seen.good) + 1))
    if seen.good in (0, seen.n):
        return RuleEnsemble(flat.sparkSession.range(1).select(prior).first()[0])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featuresCol="x").fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="x").transform(flat))
    rules = sorted(set().union(*[_tree_rules(t._call_java("rootNode")) for t in forest.trees]))
    names = [f"r{i}" for i in range(len(rules))]
    held = flat.selectExpr("label", *[f"{_holds(r, 'stats')} AS {k}" for r, k in zip(rules, names)])
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=30).fit(
        VectorAssembler(inputCols=names, outputCol="x").transform(held))
    return RuleEnsemble(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-9})


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``docs`` (text) with ``score``, the probability of good quality; null and empty texts are scored too."""
    measured = docs.select(*columns_beside(docs, "score"), statistics(F.col("text")).alias("__stats"))
    return measured.select(*columns_beside(measured, "__stats"), model.score("__stats").alias("score"))
