"""Language identification from averaged subword embeddings (Joulin et al., EACL 2017).

Each word's character n-grams are hashed to rows of an embedding table. The rows are averaged over
the text and fed to a linear softmax classifier. Embeddings and classifier are trained with
stochastic gradient descent, then a holdout set calibrates the scores and the rejection threshold.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.frames import create_local_df
from orderlake.llm.arrays import make_text_udf
from orderlake.llm.documents import skew_aware_join, store, hash_to_uniform

UNDETERMINED = "und"

MAX_ORDER = 4
MAX_NGRAM_LENGTH = 17
# Hash multipliers: the 32-bit FNV prime and the 32-bit golden ratio constant.
CHAIN = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)
# Treat non-letter ASCII characters as word separators.
NON_LETTER_TO_SPACE = bytes(
    value if value > 0x7F or chr(value).isalpha() else 0x20 for value in range(256)
)

SUBWORDS_PER_EXAMPLE = 256
# Vary the subwords per example in training and calibration so the model also handles short texts.
SUBWORD_SAMPLE_SIZES = (8, 16, 32, 64, SUBWORDS_PER_EXAMPLE)
BATCH_SIZE = 32
LOOKUP_ROWS = 1 << 16

PREDICTION_SCHEMA = "language string, best_guess string, score double"
MODEL_SCHEMA = """languages array<string>, embeddings array<float>, weights array<float>,
    sharpness double, doubt double, threshold double"""


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        max_examples: Maximum number of training documents, split evenly across languages. Each
            takes 1 KB of memory for the subwords of words sampled from its full text.
        precision: Target precision used to choose the rejection threshold.
    """

    max_examples: int = 20_000
    dimensions: int = 16
    steps: int = 2_000
    learning_rate: float = 1.0
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Logits are scaled by ``sharpness * n / (n + doubt)`` for n subwords."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0
    threshold: float = 0.0

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``language``, ``best_guess`` and its probability, ``score``.

        ``language`` is the best guess, or ``und`` if the score is below the threshold. Null texts
        and texts without letters get ``und`` with score 0, as do all texts if the model had no
        training data. Ties resolve to the first language in code point order.
        """
        return make_text_udf(
            lambda texts: list(map(self._predict, texts)), PREDICTION_SCHEMA
        )(text)

    def probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray | int
    ) -> np.ndarray:
        scale = self.sharpness * n_subwords / (n_subwords + self.doubt)
        return _softmax(mean_embeddings.astype(np.float64) @ self.weights * scale)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        params = self.languages, self.embeddings.ravel(), self.weights.ravel()
        row = *params, self.sharpness, self.doubt, self.threshold
        create_local_df(spark, [row], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model. Its predictions are identical to the original's."""
        languages, embeddings, weights, *calibration = spark.read.parquet(path).first()
        embeddings = np.array(embeddings, np.float32).reshape(1 << MAX_NGRAM_LENGTH, -1)
        weights = np.array(weights, np.float32).reshape(
            embeddings.shape[1], len(languages)
        )
        return cls(tuple(languages), embeddings, weights, *calibration)

    def _predict(self, text: bytes) -> tuple[str, str, float]:
        subwords = hash_subwords(text)
        if not (len(subwords) and self.languages):
            return UNDETERMINED, UNDETERMINED, 0.0
        embedding_sum = np.zeros(self.embeddings.shape[1])
        for start in range(0, len(subwords), LOOKUP_ROWS):
            rows = self.embeddings.take(subwords[start : start + LOOKUP_ROWS], axis=0)
            embedding_sum += np.ones(len(rows), rows.dtype) @ rows
        probabilities = self.probabilities(embedding_sum / len(subwords), len(subwords))
        best_guess = self.languages[probabilities.argmax()]
        score = probabilities.max()
        return (
            best_guess if score >= self.threshold else UNDETERMINED,
            best_guess,
            score,
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`LanguageModel.predict` for each row."""
    predictions = documents.select("doc_id", model.predict("text").alias("prediction"))
    return predictions.select("doc_id", "prediction.*")


def train_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with a null language or no letters."""
    example_languages, examples = _sample_examples(labelled, config)
    languages, labels = np.unique(
        np.array(example_languages, object), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    # Zero-initialize the embeddings so subwords of an unseen language do not favour a known one.
    model = LanguageModel(
        tuple(languages),
        embeddings=np.zeros((1 << MAX_NGRAM_LENGTH, config.dimensions), np.float32),
        weights=rng.normal(0, 0.5, (config.dimensions, len(languages))).astype(
            np.float32
        ),
    )
    is_holdout = np.arange(len(labels)) % 8 == 7
    is_holdout[np.unique(labels, return_index=True)[1]] = False
    if len(labels):
        _run_sgd(model, examples[~is_holdout], labels[~is_holdout], config, rng)
    if is_holdout.any():
        model = _calibrate(
            model, examples[is_holdout], labels[is_holdout], config.precision
        )
    return model


def hash_subwords(text: bytes) -> np.ndarray:
    """Return the hash buckets of all character 2- to 4-grams of each space-padded word."""
    padded = f" {text.translate(NON_LETTER_TO_SPACE).decode(errors='replace').lower()} "
    if not any(map(str.isalpha, padded)):
        return np.empty(0, np.int32)
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    hashes = code_points
    is_subword = in_word[:-1] | in_word[1:]
    subword_hashes = []
    for order in range(2, MAX_ORDER + 1):
        hashes = hashes[:-1] * CHAIN + code_points[order - 1 :]
        subword_hashes.append(hashes[is_subword])
        is_subword = is_subword[:-1] & in_word[order - 1 : -1]
    return ((np.concatenate(subword_hashes) * SPREAD) >> (32 - MAX_NGRAM_LENGTH)).view(
        np.int32
    )


def _sample_examples(
    labelled: DataFrame, config: TrainingConfig
) -> tuple[list[str], np.ndarray]:
    """Return languages and sampled subwords for a deterministic, shuffled sample of distinct rows."""
    labelled = labelled.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang")
    )
    counts = store(labelled.groupBy("lang").count(), "language-counts")
    quota = config.max_examples / max(counts.count(), 1)
    sampling_key = hash_to_uniform(F.lit(config.seed), "text")
    subwords_udf = make_text_udf(
        lambda texts: list(map(_sample_subwords, texts)), "binary"
    )
    sample = (
        skew_aware_join(
            labelled.withColumn("draw", sampling_key), counts, "lang", "count"
        )
        .filter(F.col("draw") * F.col("count") < quota)
        .select("draw", "lang", subwords_udf("text").alias("subwords"))
        .dropna()
        .distinct()
        .orderBy("draw", "lang")
        .limit(config.max_examples)
        .collect()
    )
    examples = np.frombuffer(b"".join(row.subwords for row in sample), np.int32)
    return [row.lang for row in sample], examples.reshape(-1, SUBWORDS_PER_EXAMPLE)


def _sample_subwords(text: bytes) -> bytes | None:
    """Sample subwords one random word at a time, so a prefix resembles a short text."""
    words = text.split()
    subwords = np.empty(0, np.int32)
    rng = np.random.default_rng(len(text))
    for i in rng.permutation(len(words)):
        subwords = np.append(subwords, rng.permutation(hash_subwords(words[i])))
        if len(subwords) >= SUBWORDS_PER_EXAMPLE:
            break
    return (
        np.resize(subwords, SUBWORDS_PER_EXAMPLE).tobytes() if len(subwords) else None
    )


def _run_sgd(
    model: LanguageModel,
    examples: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    embeddings = model.embeddings
    weights = model.weights
    flat_embeddings = embeddings.reshape(-1)
    columns = np.arange(config.dimensions)
    for step in range(config.steps):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        n_subwords = SUBWORD_SAMPLE_SIZES[step % len(SUBWORD_SAMPLE_SIZES)]
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        subwords = examples[
            np.ix_(batch, rng.integers(SUBWORDS_PER_EXAMPLE, size=n_subwords))
        ]
        mean_embeddings = embeddings[subwords].mean(axis=1)
        errors = _softmax(mean_embeddings @ weights)
        errors[np.arange(BATCH_SIZE), labels[batch]] -= 1
        updates = np.repeat(
            errors @ weights.T * (learning_rate / n_subwords), n_subwords, axis=0
        )
        flat_indices = subwords.reshape(-1, 1) * config.dimensions + columns
        np.subtract.at(flat_embeddings, flat_indices.ravel(), updates.ravel())
        weights -= mean_embeddings.T @ errors * (learning_rate / BATCH_SIZE)


def _calibrate(
    model: LanguageModel, examples: np.ndarray, labels: np.ndarray, precision: float
) -> LanguageModel:
    """Choose the maximum-likelihood logit scale, then the lowest threshold that meets ``precision``."""
    mean_embeddings = np.concatenate(
        [model.embeddings[examples[:, :n]].mean(axis=1) for n in SUBWORD_SAMPLE_SIZES]
    )
    n_subwords = np.repeat(SUBWORD_SAMPLE_SIZES, len(labels))[:, None]
    labels = np.tile(labels, len(SUBWORD_SAMPLE_SIZES))

    def log_likelihood(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(mean_embeddings, n_subwords)[
            np.arange(len(labels)), labels
        ]
        return np.log(label_probs + 1e-6).sum()

    grid = product(np.geomspace(1 / 8, 8, 13), (0.0, 4.0, 16.0, 64.0))
    model = max(
        (replace(model, sharpness=s, doubt=d) for s, d in grid), key=log_likelihood
    )
    probabilities = model.probabilities(mean_embeddings, n_subwords)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(is_correct[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    # Even on a clean holdout set, require a score at least halfway between chance and 1.
    min_threshold = (1 + 1 / len(model.languages)) / 2
    return replace(
        model,
        threshold=max(min_threshold, scores[order][meets_precision].min(initial=1.0)),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
