"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted by Spark over all labelled texts. The weights are trained on a bounded
sample by FTRL-Proximal (McMahan et al. 2013), whose L1 penalty leaves most of them at zero. Temperature
scaling, fitted on held-out texts, then turns the scores into calibrated probabilities (Guo et al. 2017).
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.llm.batches import limit_batch_bytes
from tillframe.llm.columns import (
    pack_passthrough,
    decodable_text,
    restore,
    deterministic_uniform,
)
from tillframe.llm.sampling import balanced_sample, class_sizes

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(2654435761)
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_documents`` caps the sample used to fit the weights and the temperature."""

    max_documents: int = 4000
    longest_gram: int = 3
    hash_bits: int = 18
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def gram_counts(self, text: str) -> SparseVector:
        """Return the hashed n-grams of the full lowercased text and their counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        hashes = [(code_points + np.uint32(1)) * _HASH_MULTIPLIER]
        for length in range(1, self.longest_gram):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[length:])
                * _HASH_MULTIPLIER
            )
        return np.unique(
            np.concatenate(hashes) >> (32 - self.hash_bits), return_counts=True
        )

    def tf_idf(self, text: str, idf: np.ndarray) -> SparseVector:
        """Return the text's L2-normalised TF-IDF vector, using sublinear term frequencies."""
        ngrams, counts = self.gram_counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams]
        return ngrams, values / np.linalg.norm(values)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one column of ``weights`` per language. Its size depends on ``hash_bits``, not corpus size."""

    training: TrainingConfig
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language of a text and its probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, values = self.training.tf_idf(text, self.idf)
        probabilities = _softmax(
            values @ self.weights.take(ngrams, axis=0) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with no language or no letters.

    Duplicate texts each count in the document frequencies, but only once in the sample. With no usable rows,
    the model has no languages.
    """
    examples = labelled.select(
        decodable_text().alias("text"), F.col("lang").cast("string")
    )
    examples = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = class_sizes(examples, "lang")
    if not sizes:
        return LanguageModel(config, (), np.zeros(0), np.zeros((0, 0)), 1.0)
    languages = tuple(sizes)
    idf = 1 + np.log(
        (1 + sum(sizes.values())) / (1 + _document_frequencies(examples, config)),
        dtype=np.float32,
    )

    sample = balanced_sample(
        examples, "lang", sizes, deterministic_uniform("text"), config.max_documents
    ).collect()
    sample.sort(key=lambda row: (zlib.crc32(row.text.encode()), row.text, row.lang))
    vectors = [config.tf_idf(row.text, idf) for row in sample]
    labels = np.array([languages.index(row.lang) for row in sample], np.int64)
    is_holdout = np.zeros(len(sample), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_FOLDS - 1 :: _CALIBRATION_FOLDS
            ]
        ] = True

    weights = fit_ftrl(
        [vectors[i] for i in np.flatnonzero(~is_holdout)],
        labels[~is_holdout],
        len(languages),
        config,
    )
    logits = np.array(
        [vectors[i][1] @ weights[vectors[i][0]] for i in np.flatnonzero(is_holdout)]
    )
    return LanguageModel(
        config, languages, idf, weights, fit_temperature(logits, labels[is_holdout])
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from ``text`` alone, without truncation.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the model has
    no languages. Ties go to the language that sorts first. Duplicate rows are preserved. Nothing is shuffled.
    """
    limit_batch_bytes(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    # The UDF is deterministic, but unless marked otherwise Spark evaluates it twice under a filter on the score.
    predicted = pack_passthrough(
        docs, prediction=predict.asNondeterministic()(decodable_text())
    )
    return restore(
        predicted,
        lang_pred=F.col("prediction.lang_pred"),
        score=F.col("prediction.score"),
    )


def fit_ftrl(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    n_classes: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit softmax weights by FTRL-Proximal, with per-coordinate learning rates and elastic net regularisation."""
    linear_accum, squared_accum = np.zeros(
        (2, 2**config.hash_bits, n_classes), np.float32
    )

    def compute_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        soft_thresholded = linear - linear.clip(-config.l1, config.l1)
        return -soft_thresholded / (
            (config.beta + np.sqrt(squared)) / config.alpha + config.l2
        )

    for _ in range(config.epochs):
        for (ngrams, values), label in zip(vectors, labels):
            linear, old_squared = linear_accum.take(ngrams, axis=0), squared_accum.take(
                ngrams, axis=0
            )
            weights = compute_weights(linear, old_squared)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_squared = old_squared + gradient**2
            linear_accum[ngrams] = (
                linear
                + gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared)) / config.alpha * weights
            )
            squared_accum[ngrams] = new_squared
    return compute_weights(linear_accum, squared_accum)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed as if one extra example had a uniform target, so that a perfectly classified fold
    doesn't make the model overconfident.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _document_frequencies(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Count the texts containing each hashed n-gram. Each task emits one partial count per n-gram it has seen."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(2**config.hash_bits, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_counts[config.gram_counts(text.as_py())[0]] += 1
        ngrams = np.flatnonzero(doc_counts)
        yield pa.record_batch({"gram": ngrams, "documents": doc_counts[ngrams]})

    limit_batch_bytes(examples.sparkSession)
    partial_counts = examples.select("text").mapInArrow(
        count_partition, "gram long, documents long"
    )
    totals = (
        partial_counts.groupBy("gram")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(2**config.hash_bits, np.int64)
    frequencies[totals["gram"].to_numpy()] = totals["documents"].to_numpy()
    return frequencies
