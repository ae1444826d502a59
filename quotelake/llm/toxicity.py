"""Toxicity classification with a sentence-level SVM, a subsequence kernel and the Nystroem approximation.

The kernel of two sentences is the sum of the string kernel over their words. It is approximated with a few hundred
landmark words, so a sentence's margin is a sum over its words, and each distinct word is compared with them only once.
Adjacent words that concatenate to a landmark insult are also scored as one word, to detect insults that were split up.

Labels may be document-level. All sentences of a clean document are clean, while a toxic document has at least one toxic
sentence. Training alternates between fitting the model and selecting those sentences (Andrews et al., "Support Vector
Machines for Multiple-Instance Learning", 2002). Logistic regression calibrates a document's margins to a probability.
Both sentence selection and calibration process the full text of the sampled documents on the executors.
"""

import math
import random
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import batched, compress
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import (
    WordCache,
    group_values_by_row,
    cache_per_worker,
    slice_by_bytes,
)
from quotelake.llm.columns import column, clean_text
from quotelake.llm.sentences import Sentences, join_adjacent_words, split_sentences
from quotelake.llm.string_kernel import LandmarkKernel
from quotelake.session import materialize

SLICE_BYTES = 2 << 20
WORD_CACHE_SIZE = 1_000_000
SIMILAR_WORD_POOL_SIZE = 32
LETTERS_PER_INSERTION = 5
# Shorter insults would match concatenated words by chance if inserted letters were allowed.
DISTINCTIVE_WORD_LENGTH = 8
STEM_LENGTHS = range(4, 9)
MIN_STEM_LIFT = 4
RELABEL_ITERATIONS = 2
SUMS_PER_BATCH = 1 << 20
MAX_NEWTON_ITERATIONS = 25
CONVERGENCE_TOLERANCE = 0.005
WORDS_PER_SENTENCE = 12

Sentence = list[str]
# Returns one score per sentence; higher means more likely to be toxic.
SentenceScorer = Callable[[Sentences], np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the hash-based sample and the model. ``documents`` and ``sentences`` apply per label."""

    documents: int = 2000
    sentences: int = 8000
    sentences_per_document: int = 48
    landmarks: int = 640
    cost: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A sentence's margin is ``bias`` plus the sum of its words' kernel rows times ``coefficients``."""

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray

    def judge(self) -> SentenceScorer:
        """Return a function that computes sentence margins and caches word scores."""
        kernel = LandmarkKernel(self.landmarks)
        score_words = WordCache(
            lambda words: pa.array(
                kernel.weighted(words.to_pylist(), self.coefficients)
            ),
            WORD_CACHE_SIZE,
        )
        insults = list(
            compress(
                self.landmarks,
                self.bias + kernel.weighted(self.landmarks, self.coefficients) > 0,
            )
        )
        prefixes = pa.array(
            {word[:length] for word in insults for length in range(1, len(word))},
            pa.string(),
        )
        insult_pattern = "|".join(
            (
                f"^{'.?'.join(word)}"
                if len(word) >= DISTINCTIVE_WORD_LENGTH
                else f"^{word}$"
            )
            for word in insults
        )

        def compute_margins(parsed: Sentences) -> np.ndarray:
            word_scores = score_words(parsed.words).to_numpy()
            gains = np.zeros(len(parsed.text))
            # Harmless adjacent words often resemble an insult, so a concatenation must contain all of its letters.
            for joined, word_indices, sentence_indices in join_adjacent_words(
                parsed, prefixes
            ):
                matches = np.flatnonzero(
                    pc.match_substring_regex(joined, insult_pattern).to_numpy(False)
                )
                gain = score_words(joined.take(matches)).to_numpy() - word_scores[
                    word_indices[matches]
                ].sum(axis=1)
                np.maximum.at(gains, sentence_indices[matches], gain)
            return (
                self.bias
                + np.bincount(
                    parsed.sentence, word_scores[parsed.word], len(parsed.text)
                )
                + gains
            )

        return compute_margins

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps texts to toxicity probabilities."""
        sentence_scorer = self.judge()
        return lambda texts: _sigmoid(
            _calibration_features(sentence_scorer, texts) @ self.calibration
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents, or single sentences, labelled 0 or 1 in ``labels``.

    Null labels and ids are ignored, and an id with both labels is toxic. Duplicates and near-duplicates count roughly
    once. If only one label is present, every text is scored as that label; with no labels, every text scores as clean.
    """
    doc_labels = labels.select(
        column(id_column).alias("id"), column(label_column).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    label_counts = dict(doc_labels.groupBy("label").count().collect())
    texts = documents.select(
        column(id_column).alias("id"), clean_text(text_column).alias("text")
    )
    sample = materialize(_sample_documents(texts, doc_labels, config), "sample")
    clean_counts, toxic_counts = _document_frequencies(sample)
    if not clean_counts or not toxic_counts:
        return ToxicityModel(
            [], np.zeros(0), -1.0, np.array([0, 0, 0, 10.0 if toxic_counts else -10.0])
        )
    model = _fit_sentence_model(sample, clean_counts, toxic_counts, config)
    return replace(
        model,
        calibration=_calibrate(
            model, sample, label_counts[1] / (label_counts[0] + label_counts[1])
        ),
    )


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text_column: str = "text"
) -> Column:
    """Return the probability that a document is toxic, from its text only. Null or empty text has no toxic sentence."""
    get_scorer = cache_per_worker(spark, model.scorer)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    get_scorer()(texts[rows])
                    for rows in slice_by_bytes(texts, SLICE_BYTES)
                ]
            )
        )

    return toxicity(clean_text(text_column))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving duplicates and all columns."""
    return documents.filter(
        toxicity_score(documents.sparkSession, model, text_column) < threshold
    )


def _fit_sentence_model(
    sample: DataFrame,
    clean_counts: Counter,
    toxic_counts: Counter,
    config: TrainingConfig,
) -> ToxicityModel:
    """Fit an uncalibrated model to the sentences of the sampled documents."""
    rng = random.Random(0)
    word_scores = _score_word_toxicity(clean_counts, toxic_counts)
    landmarks = _select_landmarks(word_scores, clean_counts, config.landmarks, rng)
    kernel = LandmarkKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks))
    nystroem = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    def score_by_top_word(parsed: Sentences) -> np.ndarray:
        ratios = np.array([word_scores[word] for word in parsed.words.to_pylist()])
        max_ratios = np.zeros(len(parsed.text))
        np.maximum.at(max_ratios, parsed.sentence, ratios[parsed.word])
        return max_ratios

    toxic_docs = sample.filter("label = 1")
    negatives = _sample_sentences(sample.filter("label = 0"), config.sentences)
    # Initially, label a sentence toxic if it contains a word significantly associated with toxic documents.
    significance_threshold = math.log(len(word_scores))
    insults = {
        word for word, ratio in word_scores.items() if ratio > significance_threshold
    }
    positives = _sample_sentences(
        _select_toxic_sentences(
            toxic_docs, lambda: score_by_top_word, significance_threshold, config
        ),
        config.sentences,
    )
    obfuscated = [
        _obfuscate_insults(words, insults, rng)
        for words in positives
        if insults.intersection(words)
    ]

    weights = np.zeros(nystroem.shape[1] + 1, np.float32)
    for remaining_iterations in reversed(range(RELABEL_ITERATIONS)):
        features = _sum_word_scores(
            kernel,
            positives + obfuscated + negatives,
            np.pad(nystroem, ((0, 0), (0, 1))),
        )
        features[:, -1] = 1
        labels = np.repeat([1, -1], [len(positives) + len(obfuscated), len(negatives)])
        weights = _fit_svm(features, labels, config.cost, weights)
        model = ToxicityModel(
            landmarks, nystroem @ weights[:-1], float(weights[-1]), np.zeros(0)
        )
        if remaining_iterations:
            positives = _sample_sentences(
                _select_toxic_sentences(toxic_docs, model.judge, 0, config),
                config.sentences,
            )
    return model


def _sample_documents(
    texts: DataFrame, doc_labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample documents that contain words, returning ``label``, the full ``text`` and hash-sampled ``sentences``."""

    def sample_ids(label: int) -> DataFrame:
        return (
            doc_labels.filter(F.col("label") == label)
            .orderBy(F.xxhash64("id"))
            .limit(config.documents)
        )

    sampled_docs = texts.join(F.broadcast(sample_ids(0).union(sample_ids(1))), "id")
    sentences = F.transform(
        F.filter(_split_sentences("text"), lambda x: F.size(x) > 0),
        lambda x: F.sort_array(x),
    )
    hashed = F.transform(
        sentences,
        lambda words: F.struct(F.xxhash64(words).alias("hash"), words.alias("words")),
    )
    with_sentences = sampled_docs.withColumn(
        "drawn", F.slice(F.sort_array(hashed), 1, config.sentences_per_document)
    )
    sample = with_sentences.groupBy("id", "label").agg(
        F.min(F.struct("drawn", "text")).alias("row")
    )
    # Near-duplicates almost always share their minimum or maximum sentence hash, so deduplicate on each.
    for min_or_max in (F.array_min, F.array_max):
        sample = sample.groupBy("label", min_or_max("row.drawn.hash")).agg(
            F.max("row").alias("row")
        )
    return sample.filter("size(row.drawn) > 0").selectExpr(
        "label", "row.text", "row.drawn.words AS sentences"
    )


def _split_sentences(text_column: str) -> Column:
    @F.arrow_udf("array<array<string>>")
    def sentences(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _sentence_lists(texts[rows])
                for rows in slice_by_bytes(texts, SLICE_BYTES)
            ]
        )

    return sentences(text_column)


def _sentence_lists(texts: pa.Array) -> pa.Array:
    parsed = split_sentences(texts)
    sentences = group_values_by_row(
        parsed.words.take(parsed.word), parsed.sentence, len(parsed.text)
    )
    return group_values_by_row(sentences, parsed.text, len(texts))


def _document_frequencies(sample: DataFrame) -> tuple[Counter, ...]:
    """Return each word's document frequency in the clean and in the toxic documents."""
    words = sample.select(
        "label",
        F.explode(F.array_distinct(F.flatten(_split_sentences("text")))).alias("word"),
    )
    frequencies = words.groupBy("label", "word").count().toArrow().sort_by("word")
    counts = Counter(), Counter()
    for label, word, count in zip(*frequencies.to_pydict().values(), strict=True):
        counts[label][word] = count
    return counts


def _score_word_toxicity(
    clean_counts: Counter, toxic_counts: Counter
) -> dict[str, float]:
    """Score each word in the toxic documents by its association with them, or that of a strongly associated stem.

    Stems pool the inflected forms of an insult, each of which may be too rare to be significant on its own.
    """
    prior_odds = toxic_counts.total() / clean_counts.total()
    word_ratios = _log_likelihood_ratios(clean_counts, toxic_counts, prior_odds)
    stem_ratios = _log_likelihood_ratios(
        _stem_counts(clean_counts),
        _stem_counts(toxic_counts),
        MIN_STEM_LIFT * prior_odds,
    )
    return {
        word: ratio and max([ratio, *map(stem_ratios.get, _stems(word))])
        for word, ratio in word_ratios.items()
    }


def _stems(word: str) -> list[str]:
    return [word[:length] for length in STEM_LENGTHS if length <= len(word)]


def _stem_counts(word_counts: Counter) -> Counter:
    stem_counts = Counter()
    for word, count in word_counts.items():
        for stem in _stems(word):
            stem_counts[stem] += count
    return stem_counts


def _log_likelihood_ratios(
    clean_counts: Counter, toxic_counts: Counter, odds: float
) -> dict[str, float]:
    """Return each term's one-sided log-likelihood ratio for occurring in toxic documents at more than ``odds``."""
    n_toxic = np.array(list(toxic_counts.values()))
    n_clean = np.array([clean_counts[term] for term in toxic_counts])
    observed = n_toxic / (n_toxic + n_clean)
    expected = odds / (1 + odds)
    ratios = n_toxic * np.log(observed / expected) + n_clean * np.log(
        (1 - observed).clip(1e-12) / (1 - expected)
    )
    return dict(
        zip(
            toxic_counts, np.where(observed > expected, ratios, 0).tolist(), strict=True
        )
    )


def _select_landmarks(
    word_scores: dict[str, float],
    clean_counts: Counter,
    num_landmarks: int,
    rng: random.Random,
) -> list[str]:
    """Select the most toxic words, reserving an eighth each for frequent, similarly spelled and random clean words."""
    quota = num_landmarks // 8
    toxic_words = sorted(
        word_scores, key=lambda word: (-word_scores[word], rng.random())
    )[: num_landmarks - 3 * quota]
    common_words, counts = zip(
        *clean_counts.most_common(SIMILAR_WORD_POOL_SIZE * num_landmarks), strict=True
    )
    similarity = LandmarkKernel(toxic_words).weighted(
        common_words, np.array([word_scores[word] for word in toxic_words])
    )
    hard_negatives = [
        common_words[i]
        for i in np.argsort(-similarity * np.sqrt(counts), kind="stable")[:quota]
    ]
    random_words = rng.sample(list(clean_counts), min(len(clean_counts), quota))
    return list(
        dict.fromkeys(
            [*toxic_words, *common_words[:quota], *hard_negatives, *random_words]
        )
    )


def _sample_sentences(documents: DataFrame, limit: int) -> list[Sentence]:
    """Sample up to ``limit`` distinct sentences from the ``sentences`` column by hash."""
    sentences = documents.select(F.explode("sentences").alias("words"))
    distinct = sentences.select(F.sort_array("words").alias("words")).distinct()
    return [
        list(map(sys.intern, row.words))
        for row in distinct.orderBy(F.xxhash64("words")).take(limit)
    ]


def _obfuscate_insults(
    words: Sentence, insults: set[str], rng: random.Random
) -> Sentence:
    """Insert random letters into a sentence's insults. This augmentation widens the margin to cover obfuscation."""

    def insert_random_letters(word: str) -> str:
        letters = list(word)
        for _ in range(max(1, len(word) // LETTERS_PER_INSERTION)):
            letters.insert(rng.randint(1, len(letters)), rng.choice(ascii_lowercase))
        return "".join(letters)

    return [insert_random_letters(word) if word in insults else word for word in words]


def _sum_word_scores(
    kernel: LandmarkKernel, sentences: list[Sentence], coefficients: np.ndarray
) -> np.ndarray:
    """Sum the kernel rows times ``coefficients`` over each sentence's words, in batches to limit memory use."""
    sums = np.empty((len(sentences), *coefficients.shape[1:]), np.float32)
    for batch in batched(
        enumerate(sentences), SUMS_PER_BATCH // math.prod(coefficients.shape[1:]) + 1
    ):
        word_to_index = {
            word: i
            for i, word in enumerate(
                dict.fromkeys(word for _, words in batch for word in words)
            )
        }
        word_scores = kernel.weighted(list(word_to_index), coefficients)
        for row, words in batch:
            sums[row] = word_scores[[word_to_index[word] for word in words]].sum(axis=0)
    return sums


def _select_toxic_sentences(
    toxic_docs: DataFrame,
    make_scorer: Callable[[], SentenceScorer],
    threshold: float,
    config: TrainingConfig,
) -> DataFrame:
    """Select toxic ``sentences`` from each full text: the top-scoring one, and the next highest above ``threshold``."""

    def select_top(scorer: SentenceScorer, texts: pa.Array) -> pa.Array:
        parsed = split_sentences(texts)
        scores = np.where(
            np.bincount(parsed.sentence, minlength=len(parsed.text)) > 0,
            scorer(parsed),
            -np.inf,
        )
        ranked = np.lexsort((-scores, parsed.text))
        rank = np.arange(len(ranked)) - np.searchsorted(parsed.text, parsed.text)
        selected = ranked[
            (rank == 0)
            | (scores[ranked] > threshold) & (rank < config.sentences_per_document)
        ]
        sentences = group_values_by_row(
            parsed.words.take(parsed.word), parsed.sentence, len(parsed.text)
        )
        return group_values_by_row(
            sentences.take(selected), parsed.text[selected], len(texts)
        )

    @F.arrow_udf("array<array<string>>")
    def select_positives(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = make_scorer()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    select_top(scorer, texts[rows])
                    for rows in slice_by_bytes(texts, SLICE_BYTES)
                ]
            )

    return toxic_docs.select(select_positives("text").alias("sentences"))


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, weights: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method in the primal. Labels are +1 or -1, or 0 to ignore a row."""
    is_support = np.zeros(len(labels), bool)
    for _ in range(MAX_NEWTON_ITERATIONS):
        violates_margin = (labels != 0) & (labels * (features @ weights) < 1)
        if np.mean(violates_margin != is_support) < CONVERGENCE_TOLERANCE:
            break
        is_support = violates_margin
        support_vectors = features[violates_margin]
        rhs = support_vectors.T @ labels[violates_margin].astype(np.float32)
        weights = np.linalg.solve(
            support_vectors.T @ support_vectors + np.eye(len(weights)) / cost, rhs
        ).astype(np.float32)
    return weights


def _calibration_features(scorer: SentenceScorer, texts: pa.Array) -> np.ndarray:
    """Return each text's maximum margin, toxic sentence density, density times log toxic count, and an intercept."""
    parsed = split_sentences(texts)
    margins = scorer(parsed)
    word_counts = np.bincount(parsed.text[parsed.sentence], minlength=len(texts))
    max_margins = np.full(len(word_counts), -1.0)
    np.maximum.at(max_margins, parsed.text, margins.clip(max=1))
    n_toxic = np.bincount(parsed.text, (margins + 0.5).clip(0, 1), len(word_counts))
    density = np.sqrt(n_toxic / (1 + word_counts / WORDS_PER_SENTENCE))
    return np.stack(
        [max_margins, density, density * np.log1p(n_toxic), np.ones(len(word_counts))],
        axis=1,
    )


def _calibrate(
    model: ToxicityModel, sample: DataFrame, toxic_prior: float
) -> np.ndarray:
    """Fit a logistic regression with Platt's smoothed targets, constraining feature coefficients to be non-negative."""

    @F.arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = model.judge()
        for texts in batches:
            yield pa.array(
                [
                    row
                    for rows in slice_by_bytes(texts, SLICE_BYTES)
                    for row in _calibration_features(scorer, texts[rows])
                ]
            )

    documents = sorted(
        sample.select("label", extract_features("text").alias("evidence")).collect()
    )
    features = np.array([row.evidence for row in documents])
    counts = np.bincount([row.label for row in documents])
    targets = np.repeat([1 / (counts[0] + 2), 1 - 1 / (counts[1] + 2)], counts)
    sample_weights = np.repeat(
        np.array([1 - toxic_prior, toxic_prior]) * len(documents) / counts, counts
    )
    while True:
        coefs = np.zeros(features.shape[1])
        ridge = 0.02 * np.eye(features.shape[1])
        for _ in range(MAX_NEWTON_ITERATIONS):
            probs = _sigmoid(features @ coefs)
            hessian = (
                features.T * (sample_weights * probs * (1 - probs)) @ features + ridge
            )
            coefs += np.linalg.solve(
                hessian,
                features.T @ (sample_weights * (targets - probs)) - ridge @ coefs,
            )
        if coefs[:-1].min() >= 0:
            return coefs
        features[:, coefs[:-1].argmin()] = 0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
