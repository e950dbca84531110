"""Score text quality by weak supervision: heuristic rules vote, and their accuracies are estimated from agreement.

Signals, votes and scores are all computed with built-in functions. Expectation-maximisation needs only the
count of each vote pattern, a table whose size depends on the number of rules and not on the corpus size.
The model is that of Dawid and Skene (1979) with one accuracy per rule, as in Ratner et al. (2016).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.llm.columns import WHITE_SPACE, let, text_or_empty, words
from tillframe.runtime import checkpoint_to_parquet


@dataclass(frozen=True)
class Rule:
    """A labelling function: votes -1 if the SQL predicate ``bad`` holds, else +1 if ``good`` does, else 0 (abstain)."""

    name: str
    bad: str
    good: str = "false"

    @property
    def vote(self) -> Column:
        """The vote expression, evaluated on the output of ``compute_text_signals``."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars"),
    Rule("exclamations", bad="n_exclamations > 0.25 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    Rule("vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
    Rule(
        "letters",
        bad="n_non_letters > 0.2 * word_chars",
        good="n_non_letters < 0.08 * word_chars",
    ),
    Rule(
        "function_words",
        bad="n_short_words < 0.03 * n_words",
        good="n_short_words > 0.12 * n_words",
    ),
)

# Accuracy estimates are shrunk towards this prior, which assumes rules are better than chance but never perfect.
_PRIOR_ACCURACY = 0.8
_PRIOR_SHARE = 0.1


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each rule when it does not abstain."""

    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        votes_df: DataFrame,
        n_rules: int,
        max_iterations: int = 200,
        tolerance: float = 1e-7,
    ) -> "LabelModel":
        """Estimate the accuracies from the ``votes`` column, collecting at most 3 ** n_rules pattern counts.

        The class prior is fixed as uniform. A prior learned from a mostly clean corpus would outweigh
        any rule that is the only one to detect a given kind of low-quality text.
        """
        pattern_counts = sorted(map(tuple, votes_df.groupBy("votes").count().collect()))
        model = cls((_PRIOR_ACCURACY,) * n_rules)
        for _ in range(max_iterations):
            previous = model
            model = model._improved(pattern_counts)
            if math.dist(previous.accuracies, model.accuracies) < tolerance:
                break
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its votes."""
        log_odds = sum(
            (votes[i] * weight for i, weight in enumerate(self._weights())), F.lit(0.0)
        )
        return 1 / (1 + F.exp(-log_odds))

    def _weights(self) -> list[float]:
        return [math.log(accuracy / (1 - accuracy)) for accuracy in self.accuracies]

    def _improved(self, pattern_counts: list[tuple[list[int], int]]) -> "LabelModel":
        weights = self._weights()
        n_correct = [0.0] * len(weights)
        n_votes = [0] * len(weights)
        for votes, count in pattern_counts:
            p_good = 1 / (1 + math.exp(-math.sumprod(votes, weights)))
            for i, vote in enumerate(votes):
                if vote:
                    n_correct[i] += count * (p_good if vote > 0 else 1 - p_good)
                    n_votes[i] += count
        estimates = [
            correct / total if total else _PRIOR_ACCURACY
            for correct, total in zip(n_correct, n_votes)
        ]
        return LabelModel(
            tuple(max(0.5, x + _PRIOR_SHARE * (_PRIOR_ACCURACY - x)) for x in estimates)
        )


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the ``compute_text_signals`` columns, ``votes``, ``p_good`` and ``is_good`` for each row of ``docs``.

    A document is good if its posterior exceeds ``min_probability``, so it can fail a rule and still pass. A
    tie, as when every rule abstains on a null or empty text, has a posterior of 0.5 and is not good.
    Duplicate rows are each counted and returned, a null ``doc_id`` stays null, and columns other than
    ``doc_id`` and ``text`` are ignored. Texts are read once, in full, and never shuffled.
    """
    votes_df = checkpoint_to_parquet(compute_text_signals(docs)).withColumn(
        "votes", F.array(*(rule.vote for rule in rules))
    )
    scored = votes_df.withColumn(
        "p_good", LabelModel.fit(votes_df, len(rules)).posterior(F.col("votes"))
    )
    return scored.withColumn("is_good", F.col("p_good") > min_probability)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the rules, all 0 for a null text. Blank lines are ignored."""
    text = text_or_empty()
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    tokenized = docs.select(
        "doc_id", text.alias("text"), words(text).alias("words"), lines.alias("lines")
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_short_words": count_matches(r" [\p{Ll}\p{Lo}]{1,3}+(?= )"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": F.octet_length("text")
        - F.octet_length(F.replace("text", F.lit("!"))),
        "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = F.size(tokens) - 2
    shifted = [
        F.slice(tokens, shift, n_trigrams).alias(name)
        for shift, name in enumerate("abc", start=1)
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams).alias("at"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            curr = sorted_trigrams[i]
            prev = sorted_trigrams[i - 1]
            return (
                (curr["c"] == prev["c"])
                & (curr["b"] == prev["b"])
                & (curr["a"] == prev["a"])
            )

        def get_word_positions(i: Column) -> Column:
            return F.array(
                *(
                    sorted_trigrams[i - lag]["at"] + offset
                    for lag in range(2)
                    for offset in range(3)
                )
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), n_trigrams - 1), equals_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return F.when(n_trigrams >= 2, let(trigrams, count_covered_words)).otherwise(0)
