"""Document quality scoring with random-indexing word vectors and a two-layer neural network.

Random indexing (Kanerva, Kristoferson and Holst, 2000) assigns each token a sparse random index vector.
A token's word vector is the sum of its neighbours' index vectors across the corpus. Tokens are words
and runs of symbols, hashed into a fixed number of buckets, so the table size is independent of the corpus.
Document features are pooled from the token vectors. The network is trained on a bounded sample, and
its probabilities are calibrated by temperature scaling (Guo et al., ICML 2017) on a held-out set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from recordflow.llm.arrays import to_list_array, from_list_array, mix, runs, sigmoid
from recordflow.llm.frames import sample_per_label
from recordflow.llm.packing import pack_arrays, unpack_arrays
from recordflow.llm.texts import SPACE, Chars, chunks, to_valid_text

TOKEN_HASH_BUCKETS = 1 << 15
DIMENSIONS = 48

_CONTEXT_WINDOW = 2
_NONZEROS = 2
_TOKEN_BATCH_SIZE = 4096
_TABLE_STRIPES = 64
# Scale each pooled vector to the total variance of one scalar feature, so it does not dominate the four scalars.
_FEATURE_SCALES = np.array([DIMENSIONS**-0.5] * 2 * DIMENSIONS + [1.0] * 4)
_POOLED_DIMENSIONS = len(_FEATURE_SCALES)
_HIDDEN_UNITS = 64
_TRAINING_STEPS = 3_000
_BATCH_ROWS = 128
_CALIBRATION_SHARE = 0.2


def _hash_tokens(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash bucket and the index of the text that contains it."""
    chars = Chars.of(texts)
    boundaries = np.flatnonzero(np.diff(chars.kinds, prepend=np.uint8(SPACE)))
    is_token = chars.kinds[boundaries[:-1]] != SPACE
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    return (chars.hashes(starts, ends) % TOKEN_HASH_BUCKETS).view(np.int64), chars.rows(
        starts
    )


def _partial_context_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial word-vector sums, split into stripes of table rows."""
    # Each index vector entry encodes a dimension and a sign. The two signs are counted separately.
    hashes = mix(np.arange(1, _NONZEROS * TOKEN_HASH_BUCKETS + 1, dtype=np.uint64))
    index_vectors = (
        (hashes % (2 * DIMENSIONS))
        .view(np.int64)
        .reshape(_NONZEROS, TOKEN_HASH_BUCKETS)
    )
    counts = np.zeros(TOKEN_HASH_BUCKETS * 2 * DIMENSIONS, np.int64)
    for batch in batches:
        for rows in chunks(batch["text"]):
            tokens, text_indices = _hash_tokens(batch["text"][rows].to_pylist())
            for distance in range(1, _CONTEXT_WINDOW + 1):
                left = np.flatnonzero(
                    text_indices[distance:] == text_indices[:-distance]
                )
                for word, neighbour in (
                    (tokens[left], tokens[left + distance]),
                    (tokens[left + distance], tokens[left]),
                ):
                    np.add.at(
                        counts,
                        (
                            word * 2 * DIMENSIONS
                            + index_vectors.take(neighbour, axis=1)
                        ).ravel(),
                        1,
                    )
    if counts.any():
        stripes = (counts[::2] - counts[1::2]).reshape(_TABLE_STRIPES, -1)
        yield pa.record_batch(
            {
                "stripe": np.arange(_TABLE_STRIPES),
                "sums": [_pack_signed(sums) for sums in stripes],
            }
        )


def _pack_signed(sums: np.ndarray) -> bytes:
    return pack_arrays(sums << 1 ^ sums >> 63)


def _unpack_signed(packed: bytes) -> np.ndarray:
    (zigzag,) = unpack_arrays(packed)
    return zigzag >> 1 ^ -(zigzag & 1)


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, sums in zip(
            batch["stripe"].to_pylist(), batch["sums"], strict=True
        ):
            totals[stripe] = totals.get(stripe, 0) + _unpack_signed(sums.as_py())
    for stripe, sums in totals.items():
        yield pa.record_batch({"stripe": [stripe], "sums": [_pack_signed(sums)]})


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Train one unit-length word vector per hash bucket from the ``text`` column. Unused buckets get zero vectors."""
    schema = "stripe long, sums binary"
    partial_sums = docs.select(to_valid_text("text").alias("text")).mapInArrow(
        _partial_context_sums, schema
    )
    table = np.zeros(
        (_TABLE_STRIPES, TOKEN_HASH_BUCKETS * DIMENSIONS // _TABLE_STRIPES)
    )
    for stripe, sums in (
        partial_sums.repartition(_TABLE_STRIPES, "stripe")
        .mapInArrow(_sum_stripes, schema)
        .collect()
    ):
        table[stripe] = _unpack_signed(sums)
    vectors = _normalize_rows(table.reshape(TOKEN_HASH_BUCKETS, DIMENSIONS))
    # All words co-occur with the most frequent ones. Subtract the mean to remove this uninformative shared component.
    is_seen = vectors.any(axis=1, keepdims=True)
    return _normalize_rows(
        vectors - is_seen * vectors.sum(axis=0) / max(1, is_seen.sum())
    ).astype(np.float32)


def _pool_features(texts: Sequence[str], vectors: np.ndarray) -> np.ndarray:
    """Pool token vectors into one feature row per text.

    The features are the mean, the standard deviation, the norm of the mean, the mean squared distances
    between vectors at lags 1 and 2, and log1p of the token count.
    """
    tokens, text_indices = _hash_tokens(texts)
    sums, squares = np.zeros((2, len(texts), DIMENSIONS))
    sq_distances = np.zeros((len(texts), 2))
    for text_slice in runs(text_indices):
        row = text_indices[text_slice.start]
        text_tokens = tokens[text_slice]
        for start in range(0, len(text_tokens), _TOKEN_BATCH_SIZE):
            with_lookahead = vectors.take(
                text_tokens[start : start + _TOKEN_BATCH_SIZE + 2], axis=0
            )
            block = with_lookahead[:_TOKEN_BATCH_SIZE]
            sums[row] += np.einsum("td->d", block)
            squares[row] += np.einsum("td,td->d", block, block)
            for lag in (1, 2):
                deltas = (with_lookahead[lag:] - with_lookahead[:-lag])[
                    :_TOKEN_BATCH_SIZE
                ]
                sq_distances[row, lag - 1] += np.einsum("td,td->", deltas, deltas)
    n_tokens = np.bincount(text_indices, minlength=len(texts))[:, None]
    means, squares, sq_distances = (
        values / np.maximum(n_tokens, 1) for values in (sums, squares, sq_distances)
    )
    stds = np.sqrt(np.maximum(squares - means**2, 0))
    return np.hstack(
        [
            means,
            stds,
            np.linalg.norm(means, axis=1, keepdims=True),
            sq_distances,
            np.log1p(n_tokens),
        ]
    )


def _pool_features_batch(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            np.empty((0, _POOLED_DIMENSIONS)),
            *(
                _pool_features(texts[rows].to_pylist(), vectors)
                for rows in chunks(texts)
            ),
        ]
    )


@dataclass
class Network:
    """Binary classifier with standardized inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]
    temperature: float = 1.0

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters
        inputs = np.clip((features - self.centre) / self.scale, -6, 6)
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(features)[2] / self.temperature)

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = self._forward(features)
        error = (sigmoid(logits) - labels) / len(labels)
        hidden_error = np.outer(error, self.parameters[2]) * (hidden > 0)
        return [
            inputs.T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(keepdims=True),
        ]

    def _descend(
        self, features: np.ndarray, labels: np.ndarray, batches: np.ndarray
    ) -> None:
        """Minimize cross-entropy using Adam, with weight decay and a learning rate that decays to zero."""
        moments = [np.zeros((2, *param.shape)) for param in self.parameters]
        for step, rows in enumerate(batches, 1):
            learning_rate = (
                3e-3
                * (1 - step / len(batches))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = self._gradients(features[rows], labels[rows])
            for param, gradient, (first_moment, second_moment) in zip(
                self.parameters, gradients, moments, strict=True
            ):
                gradient = gradient + 1e-3 * param
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _calibrate(
        self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> None:
        """Select the temperature with the lowest loss. Label smoothing keeps it finite when no row is misclassified."""
        targets = (labels * len(labels) + 1) / (len(labels) + 2)
        temperatures = np.geomspace(0.1, 20, 200)
        logits = self._forward(features)[2] / temperatures[:, None]
        self.temperature = float(
            temperatures[
                ((np.logaddexp(0, logits) - targets * logits) @ weights).argmin()
            ]
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        target_std: np.ndarray | float = 1.0,
    ) -> "Network":
        """Fit a network on inputs scaled to ``target_std``. If a class is missing, it predicts the smoothed prior."""
        rng = np.random.default_rng(0)
        n_features = features.shape[1]
        prior_logit = np.log([(weights @ labels + 1) / (weights @ (1 - labels) + 1)])
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
        parameters = [
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            prior_logit,
        ]
        if len(set(labels)) < 2:
            return cls(np.zeros(n_features), np.ones(n_features), parameters)
        network = cls(
            features.mean(axis=0),
            (features.std(axis=0) + 1e-6) / target_std,
            parameters,
        )
        holdout, train = np.split(
            rng.permutation(len(labels)), [int(_CALIBRATION_SHARE * len(labels))]
        )
        batches = rng.choice(
            train,
            (_TRAINING_STEPS, _BATCH_ROWS),
            p=weights[train] / weights[train].sum(),
        )
        network._descend(features, labels, batches)
        if len(holdout):
            network._calibrate(features[holdout], labels[holdout], weights[holdout])
        return network


@dataclass(frozen=True)
class QualityModel:
    vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, using all of its tokens and no other input.

        Null text is scored as empty text, whose pooled vectors are zero. Identical texts get identical scores.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(
                    _pool_features_batch(texts, self.vectors.value)
                ).round(10)
            )

        return quality(to_valid_text(text))


def train_quality(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 10_000
) -> QualityModel:
    """Train word vectors on all ``docs`` (doc_id, text) and the network on ``labels`` (doc_id, label; 1 is good).

    The network uses at most ``max_per_label`` documents per label. Null, conflicting and duplicate labels
    are handled as in ``sample_per_label``. Other columns are ignored. With empty inputs, every text scores 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(train_word_vectors(docs))

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _pool_features_batch(texts, vectors.value).ravel(),
            [_POOLED_DIMENSIONS] * len(texts),
        )

    sample = sample_per_label(docs, labels, max_per_label)
    sample = sample.select(
        "doc_id",
        "label",
        "weight",
        extract_features(to_valid_text("text")).alias("features"),
    )
    sample = sample.toArrow().sort_by("doc_id")
    features = from_list_array(sample["features"])[0].reshape(-1, _POOLED_DIMENSIONS)
    network = Network.fit(
        features,
        sample["label"].to_numpy(),
        sample["weight"].to_numpy(),
        _FEATURE_SCALES,
    )
    return QualityModel(vectors, network)
