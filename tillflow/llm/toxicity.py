"""Detect toxic passages as the maximal-scoring segments of a text's word scores.

A word's score is the log-odds that a document containing it is toxic, smoothed with a Dirichlet
prior based on the word's stem. A fixed per-word penalty gives ordinary text a negative drift, so
only clusters of indicative words form segments (Ruzzo and Tompa, 1999). Random segment scores in
clean text follow an extreme-value distribution, which converts a score to an E-value for a given
text length. A document's passages are combined using the Karlin and Altschul (1993) sum statistic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import to_columns
from tillflow.llm.runtime import (
    make_arrow_udf,
    checkpoint,
    prepare_workers,
    iter_slices,
    with_struct_fields,
)
from tillflow.llm.words import WordSpans, split_alphanumeric, group_indices, hash_spans
from tillflow.session import release

THRESHOLD = 0.7

_STEM_BYTES = 4
# Strength of the Dirichlet prior, as a pseudo-count of documents.
_PRIOR_DOCUMENTS = 12.0
# Log-odds this close to zero reflect a text's language or length rather than its tone.
_NEUTRAL_LOG_ODDS = 1.0
_WORD_PENALTY = 0.1

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
        "e_value": pa.float64(),
    }
)
_RESULT_SCHEMA = """score double,
    passages array<struct<start: int, end: int, score: double, e_value: double>>"""


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (start, stop, score), in linear time."""
    prefix_sums = np.cumsum(scores)
    positives = np.flatnonzero(scores > 0)
    # Entries: start, stop, prefix sum before (low) and after (high), last entry with a smaller low.
    stack: list[tuple[int, int, float, float, int]] = []
    for pos, gain, high in zip(
        positives.tolist(), scores[positives].tolist(), prefix_sums[positives].tolist()
    ):
        start, low, candidate = pos, high - gain, len(stack) - 1
        while True:
            while candidate >= 0 and stack[candidate][2] >= low:
                candidate = stack[candidate][4]
            if candidate < 0 or stack[candidate][3] >= high:
                break
            start, _, low, _, predecessor = stack[candidate]
            del stack[candidate:]
            candidate = predecessor
        stack.append((start, pos + 1, low, high, candidate))
    return [(start, stop, high - low) for start, stop, low, high, _ in stack]


def _hash_terms(words: WordSpans) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each word's dictionary index, and the dictionary's [stem hashes, word hashes]."""
    encoded = pc.dictionary_encode(pa.array(words.hashes()))
    word_indices = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[word_indices] = np.arange(len(word_indices))
    starts = words.starts[representatives]
    ends = words.ends[representatives]
    stems = ~hash_spans(words.data, starts, np.minimum(ends, starts + _STEM_BYTES))
    return word_indices, [
        terms.view(np.int64) for terms in (stems, encoded.dictionary.to_numpy())
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Clean and toxic document frequencies of words and stems, with calibration parameters."""

    terms: np.ndarray
    counts: np.ndarray
    # A clean text of n words has about n * rate * exp(-decay * s) segments that score above s.
    rate: float = 1.0
    decay: float = 1.0
    # The log-odds of toxicity are linear in log(1 + evidence).
    intercept: float = 0.0
    slope: float = 0.0

    def _counts_of(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.terms):
            return np.zeros((len(terms), 2))
        indices = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        return self.counts[indices] * (self.terms[indices] == terms)[:, None]

    def word_scores(
        self, words: WordSpans, held_out_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Score each word. Pass ``held_out_labels`` for leave-one-out scoring of training texts."""
        word_indices, term_hashes = _hash_terms(words)
        class_totals = self.counts.sum(axis=0) + 1.0
        class_probs = base_rates = class_totals / class_totals.sum()
        for counts in map(self._counts_of, term_hashes):
            if held_out_labels is not None:
                counts = (
                    counts[word_indices]
                    - np.eye(2)[held_out_labels[group_indices(words.offsets)]]
                ).clip(0)
            posterior = counts + _PRIOR_DOCUMENTS * class_probs
            class_probs = posterior / posterior.sum(axis=1, keepdims=True)
        log_odds = np.log(
            posterior[:, 1] / posterior[:, 0] * base_rates[0] / base_rates[1]
        )
        # Shrink by one standard error so that words seen only once or twice carry little weight.
        std_error = np.sqrt((1 / (posterior + 1)).sum(axis=1))
        scores = (
            np.sign(log_odds)
            * (np.abs(log_odds) - std_error - _NEUTRAL_LOG_ODDS).clip(0)
            - _WORD_PENALTY
        )
        return scores if held_out_labels is not None else scores[word_indices]

    def segments(
        self, words: WordSpans, held_out_labels: np.ndarray | None = None
    ) -> Iterator[tuple]:
        """Yield the word count and maximal segments of each text."""
        scores = self.word_scores(words, held_out_labels)
        for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            yield stop - start, maximal_segments(scores[start:stop])

    def surprise(self, length: int, score: float) -> float:
        """Return the negative log of a segment's E-value."""
        return self.decay * score - math.log(self.rate * length)

    def evidence(self, length: int, segments: list[tuple]) -> float:
        """Return the negative log p-value of the best segment or the best sum of top segments."""
        if not segments:
            return 0.0
        normalized_scores = sorted(
            (self.surprise(length, score) for *_, score in segments), reverse=True
        )
        e_value = math.exp(-min(normalized_scores[0], 30))
        max_evidence = -math.log(-math.expm1(-e_value))
        total = 0.0
        for rank, normalized_score in enumerate(
            (value for value in normalized_scores if value > 0), 1
        ):
            total += normalized_score
            log_factorials = math.lgamma(rank + 1) + math.lgamma(rank)
            max_evidence = max(
                max_evidence,
                min(total, total - (rank - 1) * math.log(total) + log_factorials),
            )
        return max_evidence

    def judge(self, texts: pa.Array, max_e_value: float) -> pa.StructArray:
        words = split_alphanumeric(texts)
        evidence = []
        passages = []
        for text_index, (length, segments) in enumerate(self.segments(words)):
            evidence.append(self.evidence(length, segments))
            with_e_values = (
                (*s, math.exp(-self.surprise(length, s[2]))) for s in segments
            )
            significant = [
                segment for segment in with_e_values if segment[3] <= max_e_value
            ]
            if significant:
                starts, stops = (
                    np.array([segment[:2] for segment in significant]).T
                    + words.offsets[text_index]
                )
                spans = np.stack([words.starts[starts], words.ends[stops - 1]], axis=1)
                spans = words.code_points(text_index, spans).tolist()
                significant = [
                    (*span, *segment[2:]) for span, segment in zip(spans, significant)
                ]
            passages.append(significant)
        scores = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
        columns = [
            pa.array(scores, pa.float64()),
            pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "passages"])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial clean and toxic document frequencies for each word and stem."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 2**21):
            words = split_alphanumeric(batch["text"][row_slice])
            labels = batch["toxic"][row_slice].to_numpy()
            word_indices, term_hashes = _hash_terms(words)
            text_indices = group_indices(words.offsets)
            for hashes in term_hashes:
                terms, inverse = np.unique(hashes, return_inverse=True)
                pairs = pc.unique(
                    pa.array(inverse[word_indices] * len(labels) + text_indices)
                )
                pair_terms, pair_texts = np.divmod(pairs.to_numpy(), len(labels))
                counts = np.bincount(
                    2 * pair_terms + labels[pair_texts], minlength=2 * len(terms)
                )
                yield pa.record_batch(
                    {"term": terms, "clean": counts[::2], "toxic": counts[1::2]}
                )


def _leave_one_out(
    training_df: DataFrame, model: ToxicityModel, *metrics
) -> np.ndarray:
    """Return each example's label, then ``metrics`` of its length and leave-one-out segments."""
    broadcast_model = training_df.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(texts: pa.Array, labels: pa.Array) -> pa.Array:
        results = broadcast_model.value.segments(
            split_alphanumeric(texts), labels.to_numpy()
        )
        rows = [
            [float(metric(broadcast_model.value, *result)) for metric in metrics]
            for result in results
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    metrics_udf = make_arrow_udf(
        training_df.sparkSession, compute_metrics, "array<double>"
    )
    rows = training_df.select("toxic", metrics_udf("text", "toxic")).collect()
    sorted_rows = sorted([label, *values] for label, values in rows)
    return np.array(sorted_rows, float).reshape(-1, len(metrics) + 1)


def _fit_tail(lengths: np.ndarray, max_scores: np.ndarray) -> tuple[float, float]:
    """Fit the null distribution's rate and decay to the top decile of clean texts' max scores."""
    threshold = np.quantile(max_scores, 0.9) if len(max_scores) else 0.0
    excess = max_scores[max_scores > threshold] - threshold
    decay = (len(excess) + 1) / (excess.sum() + 1)
    return (len(excess) + 1) / (lengths.sum() + 1) * math.exp(
        min(decay * threshold, 500)
    ), decay


def _fit_platt_scaling(labels: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to smoothed labels (Platt scaling) using damped Newton steps."""
    num_toxic = labels.sum()
    num_clean = (1 - labels).sum()
    targets = np.where(labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.stack([np.ones(len(labels)), np.log1p(evidence)], axis=1)
    weights, l2_penalty = np.zeros(2), 1e-3
    for _ in range(500):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, sample_size: int = 40_000) -> ToxicityModel:
    """Train a toxicity model on ``labels`` (doc_id, toxic) and the matching document texts.

    At most ``sample_size`` labeled ids are sampled by hash, which bounds the data broadcast or
    collected. Every word and stem that occurs in at least two sampled texts is kept.

    Labels other than 0 and 1 are ignored. Duplicate texts count once, as toxic if any is labeled
    toxic. With no labels every text scores 0.5; with one class, scores are close to its label.
    """
    prepare_workers(docs.sparkSession)
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*to_columns("CAST(max(toxic) AS int) AS toxic"))
        .orderBy(*to_columns("xxhash64(doc_id)", "doc_id"))
        .limit(sample_size)
    )
    training_df = checkpoint(
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(*to_columns("max(toxic) AS toxic"))
    )
    term_counts = (
        training_df.mapInArrow(_count_terms, "term long, clean long, toxic long")
        .groupBy("term")
        .agg(*to_columns("int(sum(clean)) AS clean", "int(sum(toxic)) AS toxic"))
        .filter("clean + toxic > 1")
        .toArrow()
        .sort_by("term")
    )
    counts = np.stack(
        [term_counts["clean"].to_numpy(), term_counts["toxic"].to_numpy()], axis=1
    )
    model = ToxicityModel(term_counts["term"].to_numpy(), counts.astype(np.int32))

    is_toxic, lengths, max_scores = _leave_one_out(
        training_df,
        model,
        lambda _, length, segments: length,
        lambda _, length, segments: max((score for *_, score in segments), default=0.0),
    ).T
    rate, decay = _fit_tail(lengths[is_toxic == 0], max_scores[is_toxic == 0])
    model = replace(model, rate=rate, decay=decay)
    intercept, slope = _fit_platt_scaling(
        *_leave_one_out(training_df, model, ToxicityModel.evidence).T
    )
    release(training_df)
    return replace(model, intercept=intercept, slope=slope)


def score(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.01
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and its ``passages``.

    Passages are the segments with an E-value of at most ``max_e_value``, as code point offsets.
    Null and empty texts have no passages and get the lowest score. Rows are scored independently,
    without a shuffle. Other columns pass through unless an output column overwrites them, and empty
    input gives empty output. In Chinese and Japanese each character counts as a word.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.judge(texts, max_e_value),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, score_udf("text"), "score", "passages")


def filter_out_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    return score(nested_df, model).filter(F.col("score") < threshold).select("row.*")
