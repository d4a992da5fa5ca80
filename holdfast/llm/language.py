"""Language identification by averaged embeddings of hashed character n-grams and a linear softmax (Joulin et al.)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length

from holdfast.functions.draws import DEFAULT_SEED, uniform
from holdfast.llm.arrays import Ragged, split_batches
from holdfast.llm.corpus import select_texts
from holdfast.operators.joins import lookup_join

UNDETERMINED = "und"
MAX_FIT_ROWS = 4000
_BUCKET_BITS = 16
_DIMENSIONS = 16
_MAX_NGRAM_LENGTH = 4
_CHARACTERS_AT_ONCE = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_EVERY = 5
# Small training sets run for extra epochs to reach about this many SGD steps.
_MIN_STEPS = 4000
_LEARNING_RATE = 0.2
_TEMPERATURES = np.geomspace(0.25, 8, 16)
_SHRINKAGE_NGRAM_COUNTS = (1, 3, 10, 30, 100, 300)


class _Bag(NamedTuple):
    """A sparse bag of n-grams for one text: hash bucket indices and their counts."""

    buckets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, text: str) -> "_Bag":
        """Count each word's character 2- to 4-grams, including word boundaries. A text without letters has none."""
        counts = np.zeros(2**_BUCKET_BITS, np.int64)
        padded = (
            " " + text.lower() + " " * _MAX_NGRAM_LENGTH
            if any(map(str.isalpha, text))
            else ""
        )
        for start in range(0, len(padded) - _MAX_NGRAM_LENGTH, _CHARACTERS_AT_ONCE):
            chunk = padded[start : start + _CHARACTERS_AT_ONCE + _MAX_NGRAM_LENGTH]
            np.add.at(
                counts,
                _hash_ngrams(np.frombuffer(chunk.encode("utf-32-le"), np.uint32)),
                1,
            )
        buckets = np.flatnonzero(counts > 0)
        return cls(buckets, counts[buckets].astype(np.float32))

    @property
    def shares(self) -> np.ndarray:
        return self.counts / self.counts.sum()


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the hash buckets of the n-grams that start before the last ``_MAX_NGRAM_LENGTH`` code points."""
    in_word = (code_points > ord("\N{NO-BREAK SPACE}")) | (
        code_points - np.uint32(ord("a")) < 26
    )
    code_points, num_starts = (
        code_points * in_word,
        len(code_points) - _MAX_NGRAM_LENGTH,
    )
    hashes = (code_points[:num_starts] + 1) * _HASH_MULTIPLIER
    is_ngram = in_word[:num_starts] | in_word[1 : num_starts + 1]
    ngram_hashes = []
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[offset : num_starts + offset]
        ) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes[is_ngram])
        is_ngram &= in_word[offset : num_starts + offset]
    return (np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)).astype(np.intp)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, about 4 MB regardless of training set size.

    Logits are divided by ``temperature`` and shrunk for short texts, by half at ``half_trust_grams`` n-grams.
    A prediction whose probability is below ``min_score`` is rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    half_trust_grams: float = 10.0
    min_score: float = 0.5

    def _logits(self, bags: Sequence[_Bag]) -> tuple[np.ndarray, np.ndarray]:
        mean_embeddings = np.array(
            [bag.shares @ self.embeddings.take(bag.buckets, axis=0) for bag in bags],
            np.float64,
        )
        return mean_embeddings @ self.weights, np.array(
            [bag.counts.sum() for bag in bags], np.float64
        )

    def _probabilities(
        self, logits: np.ndarray, ngram_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits
            * (
                ngram_counts / (ngram_counts + self.half_trust_grams) / self.temperature
            )[:, None]
        )


def _fit_sgd(
    bags: Sequence[_Bag],
    labels: np.ndarray,
    languages: tuple[str, ...],
    epochs: int,
    seed: int,
) -> LanguageModel:
    """Minimise log loss with SGD, one text per step, using a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages))).astype(
        np.float32
    )
    row_order = np.concatenate(
        [
            rng.permutation(len(bags))
            for _ in range(max(epochs, _MIN_STEPS // len(bags)))
        ]
    )
    for learning_rate, row in zip(
        np.linspace(_LEARNING_RATE, 0, len(row_order), dtype=np.float32), row_order
    ):
        freqs = bags[row].shares
        vectors = embeddings.take(bags[row].buckets, axis=0)
        mean_embedding = freqs @ vectors
        error = _softmax(mean_embedding @ weights)
        error[labels[row]] -= 1
        # Normalise the update so that the mean embedding's step size is independent of text length.
        embeddings[bags[row].buckets] = vectors - np.outer(
            freqs * (learning_rate / (freqs @ freqs)), weights @ error
        )
        weights -= learning_rate * np.outer(mean_embedding, error)
    return LanguageModel(languages, embeddings, weights)


def _calibrate_model(
    model: LanguageModel, bags: Sequence[_Bag], labels: np.ndarray, precision: float
) -> LanguageModel:
    """Select the scaling with the lowest holdout Brier score, then a score threshold that achieves ``precision``."""
    logits, ngram_counts = model._logits(bags)
    # Smooth the targets, as in Platt scaling, to avoid overconfidence from a finite sample.
    targets = (np.eye(len(model.languages))[labels] * len(labels) + 1) / (
        len(labels) + len(model.languages)
    )
    candidates = [
        replace(model, temperature=temperature, half_trust_grams=shrinkage)
        for temperature, shrinkage in product(_TEMPERATURES, _SHRINKAGE_NGRAM_COUNTS)
    ]
    best_model = min(
        candidates,
        key=lambda candidate: np.square(
            candidate._probabilities(logits, ngram_counts) - targets
        ).sum(),
    )
    probabilities = best_model._probabilities(logits, ngram_counts)
    order = np.argsort(-probabilities.max(axis=1), kind="stable")
    scores = probabilities.max(axis=1)[order]
    is_correct = (probabilities.argmax(axis=1) == labels)[order]
    num_accepted = (
        np.flatnonzero(
            np.cumsum(is_correct) >= precision * np.arange(1, len(order) + 1)
        ).max(initial=-1)
        + 1
    )
    threshold = (
        np.nextafter(scores[num_accepted], 2) if num_accepted < len(scores) else 0.0
    )
    return replace(best_model, min_score=max(best_model.min_score, float(threshold)))


def _sample_ngram_bags(
    labelled: DataFrame, max_rows: int, seed: int
) -> tuple[list[_Bag], list[str]]:
    """Return n-gram bags and labels for a stratified sample of at most ``max_rows`` texts.

    The sample is as balanced across languages as their counts allow, and ``seed`` determines its order.
    """

    def extract_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            bags = [
                np.array(_Bag.of(text), np.float32).tobytes()
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "bag", pa.array(bags, pa.binary())
            )

    labels = labelled.select("doc_id", "lang")
    sample_key = uniform(seed, "language sample", col("doc_id")) * col("count")
    with_counts = lookup_join(labels, labels.groupBy("lang").count(), ["lang"])
    sampled_ids = (
        with_counts.orderBy(sample_key, "doc_id").limit(max_rows).select("doc_id")
    )
    sample = labelled.join(broadcast(sampled_ids), "doc_id").mapInArrow(
        extract_bags, "doc_id bigint, lang string, bag binary"
    )
    with_sort_key = sample.filter(length("bag") > 0).withColumn(
        "draw", uniform(seed, "language order", col("doc_id"))
    )
    table = with_sort_key.toArrow().sort_by(
        [("lang", "ascending"), ("draw", "ascending")]
    )
    values, offsets = Ragged.from_binary(table["bag"].combine_chunks(), np.float32)
    bag_arrays = (np.split(values[start:end], 2) for start, end in pairwise(offsets))
    return [
        _Bag(buckets.astype(np.uint16), counts) for buckets, counts in bag_arrays
    ], table["lang"].to_pylist()


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    max_fit_rows: int = MAX_FIT_ROWS,
    precision: float = 0.99,
    epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train on the full text of at most ``max_fit_rows`` labelled documents, sampled evenly across languages.

    Executors reduce each text to at most 65,536 bucket counts. Every fifth text per language is held out to calibrate
    the scores and to find the lowest score threshold, at least 0.5, that achieves the target ``precision``.
    Rows with no label or no letters are ignored; if no rows remain, the model has no languages.
    """
    bags, label_names = _sample_ngram_bags(
        select_texts(docs, lang=label).filter("lang is not null"), max_fit_rows, seed
    )
    if not bags:
        return LanguageModel((), np.zeros((0, _DIMENSIONS)), np.zeros((_DIMENSIONS, 0)))
    languages, first_rows, labels = np.unique(
        np.array(label_names, object), return_index=True, return_inverse=True
    )
    is_holdout = (
        np.arange(len(bags)) - first_rows[labels]
    ) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
    train_rows = np.flatnonzero(~is_holdout)
    holdout_rows = np.flatnonzero(is_holdout)
    model = _fit_sgd(
        [bags[row] for row in train_rows],
        labels[train_rows],
        tuple(languages),
        epochs,
        seed,
    )
    return (
        _calibrate_model(
            model, [bags[row] for row in holdout_rows], labels[holdout_rows], precision
        )
        if len(holdout_rows)
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's most likely language as ``lang_pred``, its calibrated ``score`` and a ``rejected`` flag.

    Each prediction uses only that document's full text. Texts that are null, empty or have no letters are labelled
    ``und`` with score 0 and rejected, as are all texts if the model has no languages. Ties are broken alphabetically.
    Null ids, duplicate ids, extra columns and empty tables follow the corpus rules of ``holdfast.llm``.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_names = pa.array([UNDETERMINED, *model.languages])
        for batch in split_batches(batches, "text"):
            probabilities = np.zeros((batch.num_rows, len(label_names)))
            if model.languages:
                logits, ngram_counts = model._logits(
                    [_Bag.of(text) for text in batch["text"].to_pylist()]
                )
                probabilities[:, 1:] = (
                    model._probabilities(logits, ngram_counts)
                    * (ngram_counts > 0)[:, None]
                )
            score = probabilities.max(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": label_names.take(probabilities.argmax(axis=1)),
                    "score": score,
                    "rejected": score < model.min_score,
                }
            )

    return select_texts(docs).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, rejected boolean"
    )
