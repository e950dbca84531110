"""A domain classifier that is learned from a table of labels and applied by built-in functions alone.

It is a softmax regression on the presence of marker terms: the words, and the levels of word variety, that are
far commoner in one domain's labelled documents than in the others'.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.llm.columns import let, text_or_empty, deterministic_uniform, words
from tillframe.llm.sampling import balanced_sample, class_sizes
from tillframe.runtime import checkpoint, task_count

_MIN_LIFT = 4
# In nats: a term that belongs to no domain is about e ** -6 likely to lean this far towards one.
_MIN_EVIDENCE = 6
_L2 = 1e-5
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class DomainClassifier:
    """For each of the ``domains``, a bias and what the presence of each marker adds to it."""

    domains: tuple[str, ...]
    biases: list[float]
    weights: dict[str, list[float]]

    def posteriors(self, all_words: Column) -> Column:
        """The probability of each domain, in their order, for a document with these words."""
        weights = F.from_json(
            F.lit(json.dumps(self.weights)), "map<string, array<double>>"
        )
        logits = F.aggregate(
            F.array_intersect(_extract_terms(all_words), F.map_keys(weights)),
            F.lit(self.biases).cast("array<double>"),
            lambda sums, marker: F.zip_with(
                sums, weights[marker], lambda total, weight: total + weight
            ),
        )
        odds = let(
            logits,
            lambda values: F.transform(
                values, lambda x: F.exp(x - F.array_max(values))
            ),
        )
        return let(
            odds,
            lambda values: F.transform(
                values, lambda x: x / F.aggregate(values, F.lit(0.0), _add)
            ),
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_markers: int = 400,
) -> DomainClassifier:
    """Learn from the ``text`` of at most ``max_documents`` documents that ``labels`` gives a ``domain``.

    Every domain gets the same quota, and is then weighted back to its share of all labels. Labels with a null
    id or domain are ignored, and of conflicting ones in the sample the first in sort order counts. Without a
    labelled document the classifier knows no domain.
    """
    known = labels.select("doc_id", F.col("domain").cast("string")).dropna()
    sizes = class_sizes(known, "domain")
    if not sizes:
        return DomainClassifier((), [], {})
    chosen = F.broadcast(
        balanced_sample(
            known, "domain", sizes, deterministic_uniform("doc_id"), max_documents
        )
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(chosen, "doc_id")
    once = texts.groupBy("doc_id").agg(
        F.min(F.struct("domain", "text")).alias("example")
    )
    spread = once.repartition(task_count(docs.sparkSession), "doc_id")
    sample = checkpoint(
        spread.select(
            "example.domain",
            _extract_terms(words(F.col("example.text"))).alias("terms"),
        )
    )
    drawn = class_sizes(sample, "domain")
    if not drawn:
        return DomainClassifier((), [], {})

    markers = _select_marker_terms(sample, drawn, max_markers)
    domains = tuple(drawn)
    present = F.array_intersect(
        "terms", F.from_json(F.lit(json.dumps(markers)), "array<string>")
    )
    patterns = sorted(sample.groupBy("domain", F.sort_array(present)).count().collect())
    inputs = np.array(
        [[True, *map(set(found).__contains__, markers)] for _, found, _ in patterns],
        float,
    )
    targets = np.zeros((len(patterns), len(domains)))
    for row, (domain, _, count) in zip(targets, patterns):
        row[domains.index(domain)] = count * sizes[domain] / drawn[domain]
    biases, *weights = _fit_softmax_regression(inputs, targets / targets.sum()).tolist()
    return DomainClassifier(domains, biases, dict(zip(markers, weights)))


def _add(total: Column, value: Column) -> Column:
    return total + value


def _extract_terms(all_words: Column) -> Column:
    """The distinct words and a term for their share in tenths, whose space keeps it apart from any word."""

    def with_variety(every: Column, distinct: Column) -> Column:
        tenths = F.floor(10 * F.size(distinct) / F.greatest(F.size(every), F.lit(1)))
        return F.concat(distinct, F.array(F.concat(F.lit("variety "), tenths)))

    return let(
        all_words,
        lambda every: let(
            F.array_distinct(every), lambda distinct: with_variety(every, distinct)
        ),
    )


def _select_marker_terms(
    sample: DataFrame, drawn: dict[str, int], count: int
) -> list[str]:
    """The terms whose spread over one domain and the rest is least likely to be chance, by the likelihood ratio."""
    shares = F.create_map(
        *(
            F.lit(x)
            for domain, size in drawn.items()
            for x in (domain, size / sum(drawn.values()))
        )
    )
    counts = (
        sample.select("domain", F.explode("terms").alias("term"))
        .groupBy("domain", "term")
        .count()
    )
    compared = counts.withColumns(
        {
            "total": F.sum("count").over(Window.partitionBy("term")),
            "share": shares[F.col("domain")],
        }
    ).withColumns(
        {
            "inside": F.expr("count / total / share"),
            "outside": F.expr("try_divide(1 - count / total, 1 - share)"),
        }
    )
    evidence = F.expr("count * ln(inside) + coalesce((total - count) * ln(outside), 0)")
    telling = compared.where(
        (F.col("inside") >= _MIN_LIFT * F.col("outside")) & (evidence >= _MIN_EVIDENCE)
    )
    ranked = telling.orderBy(evidence.desc(), "term").limit(count)
    return sorted({row.term for row in ranked.collect()})


def _fit_softmax_regression(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Ridge-penalised weights by AdaGrad. Each row of ``targets`` holds an example's share under its class."""
    weights, squares = np.zeros((2, inputs.shape[1], targets.shape[1]))
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        expected = odds * (targets.sum(axis=1) / odds.sum(axis=1))[:, None]
        gradient = inputs.T @ (expected - targets) + _L2 * weights
        squares += gradient**2
        weights -= gradient / (np.sqrt(squares) + 1e-3)
    return weights
