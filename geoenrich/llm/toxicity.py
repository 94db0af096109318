"""Toxicity scoring with a small recurrent network (see `gru`) trained on labelled documents.

Each word is represented by two vectors: its word embedding, if it is in the vocabulary, and its
max-pooled character n-gram embeddings, which also cover spelling variants. Each text is split into
overlapping windows that span its full length, and its score is the maximum over those windows.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm import arrays, gru
from geoenrich.llm.corpus import configure_workers, checkpoint_to_scratch, sanitize_text
from geoenrich.llm.words import WordBatch, split_words

_WINDOW, _STRIDE = 128, 112
_EMBEDDING, _HIDDEN = 8, 12
_GRAM, _GRAM_BITS = 5, 19
_VOCABULARY, _MIN_TEXTS_PER_WORD = 50_000, 3
_WINDOWS_PER_BATCH = 384

_FOLDS, _TEXTS_PER_LABEL_AND_STEP = 8, 16
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.1
# Input noise keeps the network from memorizing training examples through weak signals.
_INPUT_NOISE = 0.08
_LABEL_NOISE_RATE = 0.05
_FEATURE_TOXICITY_SCALE = 6.0
_CONFIDENT_LOGIT = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabulary word hashes and model weights. Model size is bounded regardless of data size."""

    vocabulary: pd.Index
    weights: gru.Weights

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        inputs = _ModelInputs(self, texts)
        max_logits = np.maximum.reduceat(inputs.logits(), inputs.first_windows[:-1])
        return gru.sigmoid(max_logits.astype(float))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 8_000,
    max_chars: int = 32_000_000,
    steps: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Uses a hash-based sample of at most half of `max_rows` per class and `max_chars` characters in
    total. An id with conflicting labels is treated as toxic; null ids and labels are dropped. If a
    class is missing, the model predicts a constant: high if all examples are toxic, otherwise low.
    """
    return fit(sample_examples(docs, labels, max_rows, max_chars), steps, seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for each row, based only on its text.

    Long text is not truncated. Text that is null or has no words is scored as one empty window.
    Duplicate rows are each scored, and an empty corpus returns no rows.
    """
    configure_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts.to_pylist()))

    return docs.select("doc_id", predict_toxicity(sanitize_text()).alias("score"))


def fit(examples: list[tuple[str, bool]], steps: int, seed: int) -> ToxicityModel:
    """Train on (text, toxic) pairs with cross-entropy loss on each text's top-scoring window.

    Labels do not identify which window is toxic, so the first dimension of each word and n-gram
    embedding is estimated from counts rather than learned (see `_estimate_feature_toxicity`). Each
    step samples one fold and uses out-of-fold estimates, so the network learns their reliability.
    """
    rng = np.random.default_rng(seed)
    clean, toxic = (
        _deduplicate_by_minhash(
            [text for text, label in examples if label == target_label]
        )
        for target_label in (False, True)
    )
    texts = [*clean, *toxic]
    labels = np.repeat([0, 1], [len(clean), len(toxic)])
    model, features = _init_model(texts, rng)
    weights = model.weights
    if not (clean and toxic):
        weights["output_bias"][:] = _CONFIDENT_LOGIT if toxic else -_CONFIDENT_LOGIT
        return model

    def compute_feature_scores(mask: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: _estimate_feature_toxicity(
                list(compress(rows, mask)), labels[mask], len(weights[name])
            )
            for name, rows in features.items()
        }

    def set_feature_scores(feature_scores: dict[str, np.ndarray]) -> None:
        for name, scores in feature_scores.items():
            weights[name][:, 0] = _FEATURE_TOXICITY_SCALE * scores

    folds = np.arange(len(texts)) % min(_FOLDS, len(clean), len(toxic))
    out_of_fold_scores = [
        compute_feature_scores(folds != fold) for fold in np.unique(folds)
    ]
    optimizer = gru.Adam()
    for step in range(steps):
        fold, lr_scale = step % len(out_of_fold_scores), 1 - step / steps
        set_feature_scores(out_of_fold_scores[fold])
        class_pools = (
            np.flatnonzero((folds == fold) & (labels == label)) for label in (0, 1)
        )
        batch_indices = np.concatenate(
            [rng.choice(pool, _TEXTS_PER_LABEL_AND_STEP) for pool in class_pools]
        )
        inputs = _ModelInputs(model, [texts[i] for i in batch_indices], rng)
        forward = gru.ForwardPass(
            weights, inputs.fed, inputs.worst_windows(), learn=True
        )
        errors = gru.sigmoid(forward.logits) - labels[batch_indices].astype(np.float32)
        # Down-weight labels that the network strongly contradicts, as they are likely wrong.
        sample_weights = (1 - abs(errors)) / (1 - abs(errors) + _LABEL_NOISE_RATE)
        gradients, d_table = forward.gradients(
            inputs.table, sample_weights * errors / len(batch_indices)
        )
        optimizer.step(weights, gradients, lr_scale * _NETWORK_RATE)
        inputs.descend(d_table * (lr_scale * _EMBEDDING_RATE))
    set_feature_scores(compute_feature_scores(folds >= 0))
    return model


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> list[tuple[str, bool]]:
    """Sample distinct (text, toxic) pairs within both limits. Only sampled texts are shuffled."""
    is_toxic = (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(is_toxic)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    clean_ids, toxic_ids = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (False, True)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    candidates = texts.join(F.broadcast(clean_ids.union(toxic_ids)), "doc_id")
    candidates = checkpoint_to_scratch(
        candidates.filter(F.length("text") <= max_chars).groupBy("text").agg(is_toxic)
    )
    candidates = candidates.withColumn("draw", F.xxhash64("text"))
    sizes = (
        candidates.select("draw", F.length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    n_samples = int((np.cumsum([size for _, size in sizes]) <= max_chars).sum())
    if not n_samples:
        return []
    sample_df = candidates.filter(F.col("draw") <= sizes[n_samples - 1].draw)
    return sorted(map(tuple, sample_df.select("text", "toxic").collect()))


class _SubwordFeatures:
    """The distinct words in a `WordBatch` and the hash buckets of their character n-grams."""

    def __init__(self, words: WordBatch):
        self.of_word, self.hashes = pd.factorize(words.hashes)
        word_indices = np.zeros(len(self.hashes), int)
        word_indices[self.of_word] = np.arange(len(self.of_word))
        # N-grams include the separator on each side of the word.
        starts = words.starts[word_indices] - 1
        ends = words.ends[word_indices] + 1
        self.n_grams = np.maximum(ends - starts - _GRAM + 1, 1)
        self.owners, offsets = arrays.expand_counts(self.n_grams)
        ngram_starts = starts[self.owners] + offsets
        last_positions = ends[self.owners] - 1
        ngram_hashes = np.zeros(len(ngram_starts), np.uint64)
        for i in range(_GRAM):
            ngram_hashes = arrays.mix64(
                ngram_hashes
                + words.letters[np.minimum(ngram_starts + i, last_positions)]
            )
        self.grams = (ngram_hashes >> np.uint64(64 - _GRAM_BITS)).view(np.int64)

    def pooled(self, embeddings: np.ndarray) -> np.ndarray:
        """Max-pool the n-gram embeddings of each word."""
        starts = arrays.sizes_to_offsets(self.n_grams)
        maxima = np.empty((len(self.n_grams), embeddings.shape[1]), embeddings.dtype)
        for count in np.unique(self.n_grams):
            word_indices = np.flatnonzero(self.n_grams == count)
            ngrams = self.grams[starts[word_indices] + np.arange(count)[:, None]]
            maxima[word_indices] = embeddings.take(ngrams, axis=0).max(axis=0)
        return maxima


class _ModelInputs:
    """Model inputs for a batch of texts: an embedding table and windows of row indices into it."""

    def __init__(
        self,
        model: ToxicityModel,
        texts: list[str],
        noise_rng: np.random.Generator | None = None,
    ):
        words = split_words(texts)
        self._weights = model.weights
        self._spellings = subwords = _SubwordFeatures(words)
        self._known = model.vocabulary.get_indexer(subwords.hashes) + 1
        self._pooled = subwords.pooled(self._weights["grams"])
        self.table = np.zeros((len(self._known) + 1, 2 * _EMBEDDING), np.float32)
        self.table[1:] = np.hstack(
            [self._weights["words"].take(self._known, 0), self._pooled]
        )
        if noise_rng:
            self.table += _INPUT_NOISE * noise_rng.standard_normal(
                self.table.shape, np.float32
            )
        self.fed = gru.project_gate_inputs(self._weights, self.table)

        window_counts = 1 + -(
            -np.maximum(np.diff(words.bounds) - _WINDOW, 0) // _STRIDE
        )
        text_indices, window_indices = arrays.expand_counts(window_counts)
        self.first_windows = arrays.sizes_to_offsets(window_counts)
        self._starts = words.bounds[text_indices] + window_indices * _STRIDE
        self._ends = words.bounds[text_indices + 1]
        self._rows = np.append(subwords.of_word + 1, 0)

    def logits(self) -> np.ndarray:
        """Compute the logit of every window."""
        batches = arrays.blocks(np.ones(len(self._starts), int), _WINDOWS_PER_BATCH)
        passes = (
            gru.ForwardPass(self._weights, self.fed, self._windows(batch))
            for batch in batches
        )
        return np.concatenate([forward.logits for forward in passes])

    def worst_windows(self) -> np.ndarray:
        """Return the window with the highest logit for each text."""
        logits_by_text = np.split(self.logits(), self.first_windows[1:-1])
        return self._windows(
            self.first_windows[:-1] + [logits.argmax() for logits in logits_by_text]
        )

    def descend(self, d_table: np.ndarray) -> None:
        """Update word and n-gram embeddings by gradient descent, given a scaled table gradient."""
        d_words, d_pooled = np.split(d_table[1:], 2, axis=1)
        has_gradient = d_table[1:].any(axis=1)
        np.subtract.at(
            self._weights["words"], self._known[has_gradient], d_words[has_gradient]
        )
        ngram_mask = has_gradient[self._spellings.owners]
        ngrams = self._spellings.grams[ngram_mask]
        word_indices = self._spellings.owners[ngram_mask]
        is_max = self._weights["grams"][ngrams] == self._pooled[word_indices]
        np.subtract.at(self._weights["grams"], ngrams, d_pooled[word_indices] * is_max)

    def _windows(self, indices: slice | np.ndarray) -> np.ndarray:
        positions = self._starts[indices] + np.arange(_WINDOW)[:, None]
        return self._rows[np.where(positions < self._ends[indices], positions, -1)]


def _deduplicate_by_minhash(texts: list[str]) -> list[str]:
    """Keep one text per word-trigram MinHash signature, which near-duplicates usually share."""

    def compute_minhash(text: str) -> int:
        hashes = split_words([text]).hashes
        trigrams = sum(np.roll(hashes, k) * np.uint64(2 * k + 1) for k in range(3))
        return arrays.mix64(trigrams).min(initial=2**64 - 1)

    return list({compute_minhash(text): text for text in texts}.values())


def _init_model(
    texts: list[str], rng: np.random.Generator
) -> tuple[ToxicityModel, dict[str, list[np.ndarray]]]:
    """Return a new model with a frequent-word vocabulary, and each text's word and n-gram ids."""
    hashes, ngrams = [np.zeros(0, np.uint64)], []
    for text in texts:
        subwords = _SubwordFeatures(split_words([text]))
        hashes.append(subwords.hashes)
        ngrams.append(pd.unique(subwords.grams.astype(np.int32)))
    unique_hashes, doc_freqs = np.unique(np.concatenate(hashes), return_counts=True)
    top_indices = np.argsort(-doc_freqs, kind="stable")[:_VOCABULARY]
    vocabulary = pd.Index(
        unique_hashes[top_indices[doc_freqs[top_indices] >= _MIN_TEXTS_PER_WORD]]
    )
    # Row 0 is reserved for out-of-vocabulary words.
    words = [vocabulary.get_indexer(word_hashes) + 1 for word_hashes in hashes[1:]]

    weights = gru.init_weights(2 * _EMBEDDING, _HIDDEN, rng)
    for name, size in ("words", len(vocabulary) + 1), ("grams", 2**_GRAM_BITS):
        weights[name] = 0.01 * rng.standard_normal((size, _EMBEDDING), np.float32)
    return ToxicityModel(vocabulary, weights), {"words": words, "grams": ngrams}


def _estimate_feature_toxicity(
    texts: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Estimate, per feature, the fraction of texts containing it that are toxic because of it.

    `texts` holds each text's feature ids. A feature receives less attribution from a toxic text
    the further its toxic rate falls below the highest in that text. Estimates are shrunk towards
    zero, and a feature seen in only one toxic text scores zero.
    """
    total_counts, toxic_counts, attribution = np.zeros((3, n_features), np.float32)
    for features in texts:
        total_counts[features] += 1
    toxic_texts = [features for features in compress(texts, labels) if len(features)]
    for features in toxic_texts:
        toxic_counts[features] += 1
    toxic_rates = toxic_counts / (total_counts + 2)
    for features in toxic_texts:
        attribution[features] += (
            toxic_rates[features] / toxic_rates[features].max()
        ) ** 2
    return np.maximum(attribution - 1, 0) / (total_counts + 3)
