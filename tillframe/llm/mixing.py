"""Resample a corpus to target domain weights, given probabilistic domain assignments.

A document of t tokens, sampled at rate r, adds r * t * p tokens to a domain of posterior p. The rates minimise

    sum over domains of (expected tokens - target tokens) ** 2 / available tokens,    0 <= r <= max_rate

by accelerated projected gradient descent (Beck and Teboulle 2009). The rates are stored in a column; each step
updates that column and aggregates one sum per domain. With steps measured per token, dividing by the available
tokens bounds the curvature by 1, so a step size of 1 is always safe. Uses only built-in Spark functions.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    restore,
    text_or_empty,
    deterministic_uniform,
    words,
)
from tillframe.llm.domains import DomainClassifier
from tillframe.runtime import checkpoint, checkpoint_to_parquet

_STEPS_PER_CHECKPOINT = 10

Step = tuple[float, list[float]]


def compute_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    columns: Sequence[str] | None = None,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 60,
) -> DataFrame:
    """Return ``columns`` (all by default) plus ``n_tokens``, ``posteriors``, ``rate`` and ``copies``.

    Tokens are words. The target size is ``total_tokens``, by default the size at which the domain with the
    largest weight is used once. ``copies`` is the rate stochastically rounded by a hash of seed, id and text, so
    its expectation is the rate. Fitting stops when every domain is within ``tolerance`` of its target, as a
    fraction of the mix, or when the totals converge: infeasible targets are met as closely as the bounds allow.

    Weights are relative. A domain without a weight has a target of zero, and weights of domains unknown to the
    classifier are ignored; if none remain, every rate is 1. A null or empty text has no tokens but still gets
    a rate from its posteriors. Duplicate rows are counted separately and get the same number of copies.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("max_rate must be positive and weights must not be negative")
    text = text_or_empty()
    tokenized = pack_passthrough(
        docs,
        columns,
        words=words(text),
        draw=deterministic_uniform(F.lit(seed), "doc_id", text),
    )
    n_tokens = F.size("words").cast("long").alias("n_tokens")
    scored = checkpoint_to_parquet(
        tokenized.select(
            PASSTHROUGH_COLUMN,
            "draw",
            n_tokens,
            classifier.posteriors(F.col("words")).alias("p"),
        )
    )

    initial_rate = F.lit(min(1.0, float(max_rate)))
    rates_df = scored.withColumn(
        "state", F.struct(initial_rate.alias("rate"), initial_rate.alias("previous"))
    )
    domain_weights = [weights.get(domain, 0.0) for domain in classifier.domains]
    if any(domain_weights):
        steps = _fit_rate_steps(
            rates_df.drop(PASSTHROUGH_COLUMN, "draw"),
            domain_weights,
            total_tokens,
            max_rate,
            tolerance,
            max_steps,
        )
        rates_df = _apply_rate_steps(rates_df, steps, max_rate)
    return restore(
        rates_df,
        n_tokens=F.col("n_tokens"),
        posteriors=F.map_from_arrays(
            F.lit(list(classifier.domains)).cast("array<string>"), "p"
        ),
        rate=F.col("state.rate"),
        copies=F.ceil(F.col("state.rate") - F.col("draw")),
    )


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    packed = pack_passthrough(
        df, repeats=F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    )
    return restore(packed.select(PASSTHROUGH_COLUMN, F.explode("repeats")))


def _fit_rate_steps(
    rates_df: DataFrame,
    weights: list[float],
    total_tokens: float | None,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> list[Step]:
    """Return the gradient steps from the initial to the fitted rates. Replaying them avoids a join to the documents."""
    totals = prev_totals = _expected_tokens(rates_df, len(weights))
    available = [tokens / min(1.0, max_rate) for tokens in totals]
    if total_tokens is None:
        total_tokens = (
            available[weights.index(max(weights))] * sum(weights) / max(weights)
        )
    targets = [total_tokens * weight / sum(weights) for weight in weights]

    steps: list[Step] = []
    n_checkpointed = 0
    while (
        len(steps) < max_steps
        and _max_abs_diff(totals, targets) > tolerance * total_tokens
    ):
        momentum = max(len(steps) - 1, 0) / (len(steps) + 2)
        lookahead = [
            curr + momentum * (curr - prev) for curr, prev in zip(totals, prev_totals)
        ]
        excess = [
            (tokens - target) / size if size else 0.0
            for tokens, target, size in zip(lookahead, targets, available)
        ]
        steps.append((momentum, excess))
        updated_df = _apply_rate_steps(rates_df, steps[n_checkpointed:], max_rate)
        prev_totals, totals = totals, _expected_tokens(updated_df, len(weights))
        if len(steps) - n_checkpointed == _STEPS_PER_CHECKPOINT:
            rates_df = checkpoint(updated_df)
            n_checkpointed = len(steps)
        if (
            max(_max_abs_diff(totals, prev_totals), _max_abs_diff(totals, lookahead))
            <= tolerance * total_tokens / 20
        ):
            break
    return steps


def _apply_rate_steps(
    rates_df: DataFrame, steps: list[Step], max_rate: float
) -> DataFrame:
    """Apply the gradient steps in one fold. Chained projections would blow up the plan when a filter is pushed down."""
    steps_json = json.dumps(
        [{"momentum": momentum, "excess": excess} for momentum, excess in steps]
    )

    def apply_step(state: Column, step: Column) -> Column:
        gradient_terms = F.zip_with(
            "p", step["excess"], lambda posterior, excess: posterior * excess
        )
        lookahead = state["rate"] + step["momentum"] * (
            state["rate"] - state["previous"]
        )
        updated_rate = F.aggregate(
            gradient_terms, lookahead, lambda rate, term: rate - term
        )
        projected = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
        )
        return F.struct(projected.alias("rate"), state["rate"].alias("previous"))

    parsed_steps = F.from_json(
        F.lit(steps_json), "array<struct<momentum: double, excess: array<double>>>"
    )
    return rates_df.withColumn("state", F.aggregate(parsed_steps, "state", apply_step))


def _expected_tokens(rates_df: DataFrame, n_domains: int) -> list[float]:
    sums = rates_df.selectExpr(
        *(f"sum(state.rate * n_tokens * p[{domain}])" for domain in range(n_domains))
    ).first()
    return [tokens or 0.0 for tokens in sums]


def _max_abs_diff(left: list[float], right: list[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))
