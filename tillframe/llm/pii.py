"""Detect and redact PII: high-recall regexes generate candidate spans, and boosted trees classify them.

The trees are compiled into a SQL expression, so each document is searched, scored and redacted by built-in
functions in the task that reads it. No shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.llm import boosting
from tillframe.llm.columns import (
    pack_passthrough,
    let,
    restore,
    exclusive_scan,
    text_or_empty,
    deterministic_uniform,
)
from tillframe.llm.pii_candidates import (
    FEATURES,
    FEATURES_SQL,
    GENERATORS,
    KINDS,
    find_candidate_spans,
)
from tillframe.runtime import checkpoint

_CALIBRATION_FRACTION = 0.3
_KIND_NAME_SQL = f"array({', '.join(map(repr, KINDS))})[c.kind]"
_UTF32_BE_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their Platt scaling parameters, and a probability threshold for each of ``KINDS``."""

    trees: list[boosting.Tree]
    slope: float
    offset: float
    thresholds: tuple[float, ...]


def fit_span_model(
    annotated: DataFrame,
    min_precision: float = 0.98,
    max_candidates: int = 200_000,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> SpanModel:
    """Train on ``text`` and its labelled ``spans`` (kind, start, end), using at most ``max_candidates`` candidates.

    A candidate is positive if it exactly matches a labelled span. Some texts are held out to calibrate the trees
    and select each kind's threshold: the lowest value of at least 0.5 that reaches ``min_precision`` on the
    holdout set. With no training examples, the model rejects every candidate.
    """
    text = text_or_empty()
    candidates = annotated.select(
        "spans",
        deterministic_uniform(text).alias("fold"),
        F.explode(find_candidate_spans(text)).alias("c"),
    )
    label_sql = f"exists(spans, s -> s.kind = {_KIND_NAME_SQL} AND s.start = c.start AND s.end = c.end)"
    features_df = checkpoint(
        candidates.select(
            F.expr(FEATURES_SQL).alias("features"),
            F.expr(label_sql).alias("is_true"),
            (F.col("fold") < _CALIBRATION_FRACTION).alias("set_aside"),
            deterministic_uniform("fold", "c.kind", "c.start").alias("draw"),
        )
    )
    sample = (
        features_df.where(F.col("draw") * features_df.count() < max_candidates)
        .orderBy("draw")
        .limit(max_candidates)
    )
    count_rows = sorted(
        sample.groupBy("features", "set_aside")
        .agg(F.count("*"), F.count_if("is_true"))
        .collect()
    )
    features, is_holdout, counts, positives = (
        np.array([row[i] for row in count_rows], np.int64) for i in range(4)
    )
    examples = boosting.Examples(features.reshape(-1, len(FEATURES)), counts, positives)

    trees = boosting.fit_boosted_trees(
        examples.where(is_holdout == 0), n_trees, depth, learning_rate
    )
    holdout = examples.where(is_holdout == 1)
    margins = boosting.predict_margins(trees, holdout.features)
    slope, offset = boosting.fit_platt_scaling(margins, holdout)
    probabilities = boosting.sigmoid(slope * margins + offset)
    kind_masks = [
        holdout.features[:, list(FEATURES).index(kind)] == 1 for kind in KINDS
    ]
    thresholds = tuple(
        _select_threshold(probabilities[mask], holdout.where(mask), min_precision)
        for mask in kind_masks
    )
    return SpanModel(trees, slope, offset, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the PII ``spans`` found in ``text``, and ``redacted``, the text with each span replaced by ``[KIND]``.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``, and is
    ``certain`` if it is a well-formed email address, IPv4 address, card number or international phone number.
    Spans marked ``certain`` are always kept; others must score above their kind's threshold. Spans are ordered
    by ``KINDS``, then by position. Overlapping spans are all returned, but merged for redaction and labelled
    with the kind of the earliest span, with ties going to the longest.

    A null or empty text has no spans and is redacted to an empty string. Texts are never truncated,
    and duplicate rows are preserved.
    """
    certain_kinds = ", ".join(
        str(kind) for kind, generator in enumerate(GENERATORS) if generator.certain
    )
    log_odds_sql = f"{model.slope!r}D * ({boosting.margin_sql(model.trees, 'c.features')}) + {model.offset!r}D"
    thresholds_sql = ", ".join(
        f"{kind!r}, {threshold!r}D" for kind, threshold in zip(KINDS, model.thresholds)
    )
    featurized_sql = f"transform(proposed, c -> struct(c.kind, c.start, c.end, {FEATURES_SQL} AS features))"
    scored_sql = f"""transform({featurized_sql}, c -> struct(
        {_KIND_NAME_SQL} AS kind, c.start, c.end, 1 / (1 + exp(-({log_odds_sql}))) AS probability,
        c.kind IN ({certain_kinds}) AND c.features[{list(FEATURES).index("well_formed")}] = 1 AS certain))"""
    accepted_sql = f"filter({scored_sql}, s -> s.certain OR s.probability > map({thresholds_sql})[s.kind])"

    with_candidates = pack_passthrough(docs, text=text_or_empty()).withColumn(
        "proposed", find_candidate_spans(F.col("text"))
    )
    with_spans = with_candidates.withColumn("spans", F.expr(accepted_sql))
    return restore(
        with_spans,
        spans=F.col("spans"),
        redacted=_redact_spans(F.col("text"), F.col("spans")),
    )


def _select_threshold(
    probabilities: np.ndarray, examples: boosting.Examples, min_precision: float
) -> float:
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5])]:
        accepted = examples.where(probabilities > threshold)
        if accepted.positives.sum() >= min_precision * accepted.counts.sum():
            break
    # Add an epsilon so a rejected example stays rejected when SQL rounds its probability differently.
    return float(threshold) + 1e-9


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with ``[KIND]``. Slices the text as fixed-width UTF-32 for constant-time access to any offset."""

    def to_sort_key(span: Column) -> Column:
        start, end, kind = (
            span[field].alias(field) for field in ("start", "end", "kind")
        )
        return F.struct(start, (-span["end"]).alias("longest_first"), end, kind)

    def redact(utf32: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BE_BOM), utf32.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def build_segment(max_prev_end: Column, i: Column) -> Column:
            span = sorted_spans[i]
            segment = F.concat(
                slice_text(max_prev_end, span["start"]),
                F.format_string("[%S]", span["kind"]),
            )
            return F.when(span["start"] >= max_prev_end, segment)

        segments = F.transform(
            exclusive_scan(sorted_spans["end"], F.greatest), build_segment
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.array_max(sorted_spans["end"]), F.length(text)),
        )

    spans_by_start = F.sort_array(F.transform(spans, to_sort_key))
    redacted = let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda utf32: let(spans_by_start, lambda x: redact(utf32, x)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
