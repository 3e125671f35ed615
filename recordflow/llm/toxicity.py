"""Toxicity classification using a sentence-level SVM with a subsequence string kernel and Nystroem landmarks.

The kernel between two sentences is the sum of ``string_kernel`` over their distinct words. Landmarks are
single words from the training sample, so a sentence's margin is a sum over its words, and scoring a
corpus evaluates the kernel about once per distinct word per task. Preprocessing strips symbols within
words and spaces between single letters; the kernel handles inserted letters.

Labels may apply to sentences or whole documents. Every sentence in a clean document is a negative example,
while the positives in a toxic document are selected iteratively by multiple-instance learning (Andrews et al.,
NIPS 2002). A toxic document with no evidence of toxicity is treated as mislabelled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from recordflow.llm.arrays import (
    distinct,
    sizes_to_offsets,
    batch_slices,
    concat_ranges,
    run_starts,
    sigmoid,
)
from recordflow.llm.frames import sample_per_label
from recordflow.llm.string_kernel import LandmarkKernel
from recordflow.llm.texts import (
    CHUNK_BYTES,
    SPACE,
    SYMBOL,
    WORD,
    Chars,
    chunks,
    find_true_runs,
    to_valid_text,
)
from recordflow.sources.workspace import materialize

# Longer sentences are split so that margins do not grow with word count alone.
_SENTENCE_WORDS = 24
# A word is suspicious if a prefix of one of these lengths meets both the toxic-to-clean frequency ratio
# threshold and the log-likelihood ratio threshold.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 9, 64)
_CLASS_RATIO_THRESHOLD = 5
_SIGNIFICANCE_THRESHOLD = 7.0
# Words above this fraction of a toxic text's highest suspicion score are initially treated as toxic.
_RELATIVE_SUSPICION_THRESHOLD = 0.5
# Each round fits up to _WORKING_SET_SIZE toxic sentences and adds half that many hard negatives to the working set.
_TRAINING_ROUNDS = 3
_WORKING_SET_SIZE = 3_000
_SVM_COST = 3.0
# Number of slots in each task's word score cache.
_WORD_CACHE_SIZE = 1 << 20


@dataclass
class _Sentences:
    """Tokenized texts: their vocabulary, and one (``sentence``, ``word``) entry per distinct word in each sentence."""

    chars: Chars
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sentence: np.ndarray
    word: np.ndarray
    text_of_sentence: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "_Sentences":
        chars = Chars.of(texts)
        symbols = np.flatnonzero(chars.kinds == SYMBOL)
        terminators = symbols[
            np.isin(chars.codes[symbols], list(map(ord, ".!?")))
            & (chars.kinds[symbols + 1] == SPACE)
        ]
        chars.codes[terminators + 1] = ord("\n")
        chars = chars.without(symbols)
        starts, ends = find_true_runs(chars.kinds == WORD)
        is_spelled_out = (ends[1:] - starts[:-1] == 3) & (
            chars.codes[ends[:-1]] == ord(" ")
        )
        chars = chars.without(ends[:-1][is_spelled_out])

        starts, ends = find_true_runs(chars.kinds == WORD)
        sentence_starts = run_starts(
            np.searchsorted(np.flatnonzero(chars.codes == ord("\n")), starts)
        )
        is_first_word = (
            concat_ranges(
                np.zeros_like(sentence_starts),
                np.diff(sentence_starts, append=len(starts)),
            )
            % _SENTENCE_WORDS
            == 0
        )
        hashes, unique_indices, word_ids = distinct(chars.hashes(starts, ends))
        entries = np.sort((np.cumsum(is_first_word) - 1) << 32 | word_ids)
        sentence_ids, word_ids = np.divmod(entries[run_starts(entries)], 1 << 32)
        return cls(
            chars,
            hashes,
            starts[unique_indices],
            ends[unique_indices],
            sentence_ids,
            word_ids,
            chars.rows(starts[is_first_word]),
        )

    def words(self, word_ids: np.ndarray | slice = slice(None)) -> list[str]:
        return self.chars.strings(self.starts[word_ids], self.ends[word_ids])


def _text_features(
    margins: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Build per-text features: intercept, maximum sentence margin, and the sum and mean of squared excess over -1."""
    max_margins = np.full(num_texts, -1.0)
    np.maximum.at(max_margins, text_ids, margins)
    total_excess = np.bincount(text_ids, np.clip(margins + 1, 0, 3) ** 2, num_texts)
    mean_excess = total_excess / np.maximum(
        np.bincount(text_ids, minlength=num_texts), 1
    )
    return np.column_stack(
        [
            np.ones(num_texts),
            np.minimum(max_margins, 2),
            np.log1p(total_excess),
            np.sqrt(mean_excess),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM. A sentence's margin is ``bias`` plus its ``landmarks`` kernel values weighted by ``coefficients``."""

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray

    def _score_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = LandmarkKernel(self.landmarks)
        cached_hashes = np.zeros(_WORD_CACHE_SIZE, np.uint64)
        cached_scores = np.zeros(_WORD_CACHE_SIZE)
        for texts in batches:
            scores = np.empty(len(texts))
            for rows in chunks(texts):
                sentences = _Sentences.of(texts[rows].to_pylist())
                slots = sentences.hashes % _WORD_CACHE_SIZE
                word_scores = cached_scores[slots]
                misses = np.flatnonzero(cached_hashes[slots] != sentences.hashes)
                word_scores[misses] = kernel.combined(
                    sentences.words(misses), self.coefficients
                )
                cached_hashes[slots], cached_scores[slots] = (
                    sentences.hashes,
                    word_scores,
                )
                margins = self.bias + np.bincount(
                    sentences.sentence, word_scores[sentences.word]
                )
                features = _text_features(
                    margins, sentences.text_of_sentence, rows.stop - rows.start
                )
                scores[rows] = sigmoid((features * self.calibration).sum(axis=1))
            yield pa.array(scores)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based on all its sentences and independent of other rows.

        Null texts and texts without words are scored as clean. Identical texts get identical scores.
        """

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._score_batches(batches)

        return toxicity(to_valid_text(text))


class _TrainingSet:
    """Sentences of labelled texts, encoded with a shared vocabulary."""

    def __init__(self, texts: Sequence[str], is_toxic: np.ndarray):
        word_to_id: dict[str, int] = {}
        word_ids, sizes, text_ids = [], [], []
        for rows in batch_slices(np.array([len(text) for text in texts]), CHUNK_BYTES):
            sentences = _Sentences.of(texts[rows])
            global_ids = np.array(
                [
                    word_to_id.setdefault(word, len(word_to_id))
                    for word in sentences.words()
                ],
                np.int32,
            )
            word_ids.append(global_ids[sentences.word])
            sizes.append(np.bincount(sentences.sentence))
            text_ids.append(sentences.text_of_sentence + rows.start)
        self.vocabulary = list(word_to_id)
        self.is_toxic = is_toxic
        self.word, self.sizes, self.text = map(
            np.concatenate, (word_ids, sizes, text_ids)
        )
        self._starts = sizes_to_offsets(self.sizes)[:-1]

    def per_sentence(self, reducer: np.ufunc, word_values: np.ndarray) -> np.ndarray:
        return reducer.reduceat(word_values[self.word], self._starts)

    def best_in_text(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return, for each sentence, the maximum value across all sentences in the same text."""
        max_values = np.full(len(self.is_toxic), -np.inf)
        np.maximum.at(max_values, self.text, sentence_values)
        return max_values[self.text]

    def suspicion(self) -> np.ndarray:
        """Score how strongly each word or one of its prefixes is associated with toxic texts; 0 if not significant.

        The score is the log-likelihood ratio of its occurrences, provided it is heavily overrepresented in toxic texts.
        Term frequency within each text is scaled sublinearly.
        """
        text_ids = np.repeat(self.text, self.sizes)
        scores = np.zeros(len(self.vocabulary))
        base_rate = self.is_toxic[text_ids].mean()
        for length in _STEM_LENGTHS:
            stem_ids = (
                pa.array([word[:length] for word in self.vocabulary])
                .dictionary_encode()
                .indices.to_numpy()
            )
            keys, counts = np.unique(
                text_ids << 32 | stem_ids[self.word], return_counts=True
            )
            in_toxic = self.is_toxic[keys >> 32]
            keys = keys & 0xFFFFFFFF
            log_tf = 1 + np.log(counts)
            toxic_tf = np.bincount(keys, log_tf * in_toxic)
            clean_tf = np.bincount(keys, log_tf * ~in_toxic)
            toxic_rate = toxic_tf / (toxic_tf + clean_tf)
            llr = toxic_tf * np.log(toxic_rate / base_rate + 1e-9) + clean_tf * np.log(
                (1 - toxic_rate) / (1 - base_rate) + 1e-9
            )
            is_overrepresented = (
                toxic_tf * (1 - base_rate)
                >= _CLASS_RATIO_THRESHOLD * clean_tf * base_rate
            )
            scores = np.maximum(scores, (llr * is_overrepresented)[stem_ids])
        return scores * (scores >= min(_SIGNIFICANCE_THRESHOLD, scores.max()))

    def kernel_rows(
        self, kernel: LandmarkKernel, sentence_ids: np.ndarray, augment=str
    ) -> np.ndarray:
        rows = []
        for batch in batch_slices(self.sizes[sentence_ids], 4096):
            sizes = self.sizes[sentence_ids[batch]]
            word_ids, inverse = np.unique(
                self.word[concat_ranges(self._starts[sentence_ids[batch]], sizes)],
                return_inverse=True,
            )
            matrix = kernel.matrix(
                [augment(self.vocabulary[word_id]) for word_id in word_ids]
            )
            rows.append(np.add.reduceat(matrix[inverse], sizes_to_offsets(sizes)[:-1]))
        return np.vstack(rows)


def _select_landmarks(
    data: _TrainingSet, word_scores: np.ndarray, num_landmarks: int
) -> list[str]:
    """Select suspicious words from toxic texts, the most similar words from clean texts, and frequent words."""

    def select_top_words(scores: np.ndarray, fraction: float) -> list[str]:
        top_ids = np.argsort(-scores, kind="stable")[
            : max(1, int(fraction * num_landmarks))
        ]
        return [data.vocabulary[word_id] for word_id in top_ids if scores[word_id] > 0]

    in_toxic = np.repeat(data.is_toxic[data.text], data.sizes)
    toxic_counts = np.bincount(data.word, in_toxic)
    clean_counts = np.bincount(data.word, ~in_toxic)
    max_scores = np.repeat(
        data.best_in_text(data.per_sentence(np.maximum, word_scores)), data.sizes
    )
    toxic_words = select_top_words(
        np.bincount(
            data.word,
            in_toxic
            & (word_scores[data.word] > _RELATIVE_SUSPICION_THRESHOLD * max_scores),
        ),
        0.6,
    )
    similarity = np.concatenate(
        [
            block.max(axis=1)
            for block in LandmarkKernel(toxic_words).blocks(data.vocabulary)
        ]
    )
    similar_clean_words = select_top_words(
        similarity * np.log1p(clean_counts) * (clean_counts > toxic_counts), 0.35
    )
    return list(
        dict.fromkeys(
            toxic_words + similar_clean_words + select_top_words(clean_counts, 0.05)
        )
    )


def _fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Minimize L2-regularized squared hinge loss by Newton's method (Chapelle, 2007). The last weight is the bias."""
    features = np.column_stack([features, np.ones(len(features), features.dtype)])
    penalty = np.diag([*np.ones(features.shape[1] - 1), 1e-3])
    active_set = np.ones(len(labels), bool)
    for _ in range(30):
        weighted = features[active_set].T * costs[active_set].astype(features.dtype)
        weights = np.linalg.solve(
            weighted @ features[active_set] + penalty, weighted @ labels[active_set]
        )
        previous_active_set = active_set
        active_set = labels * (features @ weights.astype(features.dtype)) < 1
        if (previous_active_set == active_set).all():
            break
    return weights


def _fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, regularized towards using only the maximum margin when the data is uninformative."""
    prior = np.array([0.0, 3.0, 0.0, 0.0])
    penalty = np.eye(features.shape[1])
    calibration = np.zeros_like(prior)
    weights = weights / weights.mean()
    for _ in range(30):
        probabilities = sigmoid(features @ calibration)
        gradient = features.T @ (weights * (probabilities - is_toxic)) + penalty @ (
            calibration - prior
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + penalty
        calibration -= np.linalg.solve(hessian, gradient)
    return calibration


def fit_toxicity(
    texts: Sequence[str], is_toxic: np.ndarray, weights: np.ndarray, landmarks: int
) -> ToxicityModel:
    """Fit a model in memory. If no word separates the classes, the model predicts the toxic base rate."""
    data = _TrainingSet(texts, is_toxic) if texts else None
    if (
        data is None
        or len(set(is_toxic[data.text])) < 2
        or not (word_scores := data.suspicion()).any()
    ):
        odds = (weights[is_toxic].sum() + 0.5) / (weights[~is_toxic].sum() + 1)
        return ToxicityModel(
            ["a"], np.zeros(1), -1.0, np.array([np.log(odds), 0, 0, 0])
        )
    rng = np.random.default_rng(0)
    landmark_words = _select_landmarks(data, word_scores, landmarks)
    kernel = LandmarkKernel(landmark_words)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmark_words).astype(float)
    )
    projection = (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)

    def insert_noise_char(word: str) -> str:
        position = rng.integers(1, max(2, len(word)))
        return f"{word[:position]}_{word[position:]}"

    in_toxic = is_toxic[data.text]
    margins = data.per_sentence(np.maximum, word_scores)
    is_witness = margins > _RELATIVE_SUSPICION_THRESHOLD * data.best_in_text(margins)
    clean_ids = np.flatnonzero(~in_toxic)
    negatives = rng.permutation(clean_ids)[:_WORKING_SET_SIZE]
    for _ in range(_TRAINING_ROUNDS):
        positives = rng.permutation(np.flatnonzero(in_toxic & is_witness))[
            :_WORKING_SET_SIZE
        ]
        negatives = np.union1d(
            negatives,
            clean_ids[
                np.argsort(-margins[clean_ids], kind="stable")[: _WORKING_SET_SIZE // 2]
            ],
        )
        # Augment with obfuscated copies of the toxic sentences to make the model robust to such spellings.
        groups = [
            (positives, str, 1, _SVM_COST),
            (positives, insert_noise_char, 1, _SVM_COST / 4),
            (negatives, str, -1, _SVM_COST),
        ]
        features = np.vstack(
            [
                data.kernel_rows(kernel, rows, augment) @ projection
                for rows, augment, _, _ in groups
            ]
        )
        labels, costs = np.concatenate(
            [np.tile([[label], [cost]], len(rows)) for rows, _, label, cost in groups],
            axis=1,
        )
        *svm_weights, bias = _fit_svm(features, labels, costs)
        coefficients = projection @ np.array(svm_weights)
        margins = bias + data.per_sentence(
            np.add, kernel.combined(data.vocabulary, coefficients)
        )
        is_best_witness = margins == data.best_in_text(
            np.where(is_witness, margins, -np.inf)
        )
        is_witness = (margins > 0) | is_best_witness
    calibration = _fit_calibration(
        _text_features(margins, data.text, len(texts)), is_toxic, weights
    )
    return ToxicityModel(landmark_words, coefficients, float(bias), calibration)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 2_000,
    max_characters: int = 10_000_000,
    landmarks: int = 512,
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is toxic and 0 is clean.

    The training sample is capped at ``per_label`` untruncated texts per label, keeping the shortest
    that fit within ``max_characters`` in total. Null, conflicting and duplicate labels are handled as in
    ``sample_per_label``. Other columns are ignored. Empty input produces a model that classifies nothing as toxic.
    """
    sample = sample_per_label(docs, labels, per_label).withColumn(
        "text", to_valid_text("text")
    )
    sample = materialize(
        sample.groupBy("text", "label").agg(F.sum("weight").alias("weight"))
    )
    lengths = np.sort(sample.select(F.length("text")).toArrow()[0].to_numpy())
    length_cutoff = lengths[np.cumsum(lengths) > max_characters].min(
        initial=max_characters + 1
    )
    rows = sample.filter(F.length("text") < int(length_cutoff)).toArrow()
    rows = rows.sort_by([("text", "ascending"), ("label", "ascending")])
    return fit_toxicity(
        rows["text"].to_pylist(),
        rows["label"].to_numpy() == 1,
        rows["weight"].to_numpy(),
        landmarks,
    )
