"""A sentence-level support vector machine (SVM), fitted to a bounded sample of labelled texts.

The kernel of two sentences is the sum of the subsequence kernels of their words. The Nyström method
(Williams and Seeger, 2001) approximates it with a few hundred landmark words, so the decision
function is a weighted sum of kernels against those landmarks.

Labels apply to whole texts, which may contain several sentences. Every sentence in a clean text is
treated as clean. In a toxic text, the toxic sentences are those with a word similar to a cue word
(one that discriminates toxic from clean texts), always including the highest-scoring sentence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamelake.llm.support.arrays import (
    top_n_per_group,
    parent_indices,
    run_starts,
    hash_uint64,
)
from gamelake.llm.toxicity.kernel import (
    SUBSEQUENCE_LENGTHS,
    compute_kernel_matrix,
    build_kernel_table,
    lookup_kernel_values,
)
from gamelake.llm.toxicity.sentences import Sentences, split_sentences

# Cap landmark candidates per toxic text so that a heavily duplicated text cannot supply them all.
CUES_PER_TEXT = 5
# How often a toxic word occurs in clean texts, relative to an equally frequent neutral word.
LABEL_NOISE_RATE = 0.1
# Very few words reach even half of this log-likelihood ratio by chance.
STRONG_EVIDENCE_THRESHOLD = 15.0
NUM_MINHASHES = 4
CUE_SMOOTHING = 0.3
TRAINING_PASSES = 2
SENTENCES_PER_PASS = 2000
# Augment every nth toxic sentence with an obfuscated copy. More would make word fragments score
# as toxic.
OBFUSCATION_INTERVAL = 3
NEWTON_STEPS = 30
# The bias is fixed: a sentence with no similarity to any landmark is clean by a full margin.
BIAS = -1.0
MIN_EIGENVALUE = 1e-4
MAX_MARGIN = 1.5
PRIOR_SENTENCES = 4
CALIBRATION_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM with probability calibration.

    A sentence's margin is ``BIAS`` plus its kernels against ``landmarks``, weighted by
    ``coefficients``. ``calibration`` holds the logistic regression weights that map a text's
    margins to its probability of being toxic.
    """

    landmarks: pa.Array
    coefficients: np.ndarray
    calibration: np.ndarray

    def table(self) -> np.ndarray:
        return build_kernel_table(self.landmarks, self.coefficients)

    def chances(self, texts: pa.Array, kernel_table: np.ndarray) -> np.ndarray:
        sentences = split_sentences(texts)
        word_scores = lookup_kernel_values(sentences.vocabulary, kernel_table)
        return _sigmoid(
            _build_calibration_features(sentences, word_scores) @ self.calibration
        )


def fit(
    texts: pa.Array, is_toxic: np.ndarray, landmarks: int, cost: float, seed: int
) -> ToxicityModel:
    """Fit and calibrate the model, using cue words for up to half of the landmarks.

    Each pass adds hard negatives: the clean words and sentences most easily misclassified as
    toxic. If there are no cue words, the model predicts the toxic base rate for every text.
    """
    sentences = split_sentences(texts)
    words = sentences.vocabulary
    evidence, clean_counts, cues = _find_cue_words(sentences, is_toxic)
    landmark_ids = cues[: max(landmarks // 2, 1)]
    coefficients = np.zeros(0)
    word_scores = np.zeros(len(words))
    if len(landmark_ids):
        rng = np.random.default_rng(seed)
        gram = compute_kernel_matrix(words.take(landmark_ids), words.take(landmark_ids))
        confidence = np.minimum(evidence[landmark_ids] / STRONG_EVIDENCE_THRESHOLD, 1)
        coefficients = np.linalg.solve(
            gram + CUE_SMOOTHING * np.eye(len(gram)), confidence
        )
        word_scores = lookup_kernel_values(
            words, build_kernel_table(words.take(landmark_ids), coefficients)
        )
        is_candidate = (evidence > 0) | (clean_counts == 0)
        toxic_ids = _select_toxic_sentences(
            sentences, is_toxic, word_scores * is_candidate, rng
        )
        all_clean_ids = np.flatnonzero(
            ~is_toxic[parent_indices(sentences.text_offsets)]
        )
        clean_ids = rng.permutation(all_clean_ids)[:SENTENCES_PER_PASS]
        for passes_left in range(TRAINING_PASSES, 0, -1):
            hard_negatives = np.argsort(-sentences.sums(word_scores)[all_clean_ids])[
                :SENTENCES_PER_PASS
            ]
            clean_ids = np.union1d(clean_ids, all_clean_ids[hard_negatives])
            false_positive_scores = word_scores * np.sqrt(np.log2(1 + clean_counts))
            false_positive_scores[landmark_ids] = -np.inf
            num_new_landmarks = (landmarks - len(landmark_ids)) // passes_left
            landmark_ids = np.union1d(
                landmark_ids, np.argsort(-false_positive_scores)[:num_new_landmarks]
            )
            coefficients = _fit_svm(
                sentences, toxic_ids, clean_ids, words.take(landmark_ids), cost
            )
            word_scores = lookup_kernel_values(
                words, build_kernel_table(words.take(landmark_ids), coefficients)
            )
    calibration = _fit_platt_scaling(
        _build_calibration_features(sentences, word_scores), is_toxic
    )
    return ToxicityModel(words.take(landmark_ids), coefficients, calibration)


def _find_cue_words(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's toxicity evidence and clean-text count, plus the ranked cue word ids."""
    text_ids = parent_indices(sentences.text_offsets)[
        parent_indices(sentences.offsets)
    ].astype(np.int64)
    pairs = np.sort(text_ids << 32 | sentences.codes)
    pairs = pairs[run_starts(pairs)]
    text_ids, word_ids = _deduplicate_by_minhash(pairs >> 32, pairs.astype(np.int32))
    toxic_counts, clean_counts = (
        np.bincount(
            word_ids[is_toxic[text_ids] == label], minlength=len(sentences.vocabulary)
        )
        for label in (True, False)
    )
    # Log-likelihood ratio of a word occurring almost only in toxic texts versus being neutral.
    base_rate = (toxic_counts.sum() + 1) / (len(word_ids) + 2)
    cue_toxic_rate = 1 - (1 - base_rate) * LABEL_NOISE_RATE
    log_ratio = toxic_counts * np.log(
        cue_toxic_rate / base_rate
    ) + clean_counts * np.log(LABEL_NOISE_RATE)
    has_features = pc.utf8_length(sentences.vocabulary).to_numpy() + 2 >= min(
        SUBSEQUENCE_LENGTHS
    )
    evidence = (
        np.maximum(log_ratio, 0)
        * (toxic_counts > 1)
        * has_features
        * clean_counts.any()
    )
    text_ids, word_ids = text_ids[is_toxic[text_ids]], word_ids[is_toxic[text_ids]]
    candidates = word_ids[top_n_per_group(text_ids, CUES_PER_TEXT, -evidence[word_ids])]
    cues = np.intersect1d(candidates, np.flatnonzero(evidence))
    return evidence, clean_counts, cues[np.argsort(-evidence[cues], kind="stable")]


def _deduplicate_by_minhash(
    text_ids: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the text-word pairs of one text per MinHash signature; duplicates add no evidence."""
    word_hashes = (
        hash_uint64(word_ids.astype(np.uint64) * NUM_MINHASHES + i + 1)
        for i in range(NUM_MINHASHES)
    )
    signatures = [
        np.minimum.reduceat(hashes, run_starts(text_ids)) for hashes in word_hashes
    ]
    is_first = np.isin(
        text_ids,
        np.unique(text_ids)[np.unique(signatures, axis=1, return_index=True)[1]],
    )
    return text_ids[is_first], word_ids[is_first]


def _select_toxic_sentences(
    sentences: Sentences,
    is_toxic: np.ndarray,
    cue_similarity: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    text_ids = parent_indices(sentences.text_offsets)
    candidates = np.flatnonzero(is_toxic[text_ids])
    max_similarity = np.maximum.reduceat(
        cue_similarity[sentences.codes], sentences.offsets[:-1]
    )[candidates]
    confident_ids = rng.permutation(candidates[max_similarity > 0.5])[
        :SENTENCES_PER_PASS
    ]
    return np.union1d(
        candidates[top_n_per_group(text_ids[candidates], 1, -max_similarity)],
        confident_ids,
    )


def _fit_svm(
    sentences: Sentences,
    toxic_ids: np.ndarray,
    clean_ids: np.ndarray,
    landmarks: pa.Array,
    cost: float,
) -> np.ndarray:
    """Minimise the squared hinge loss on Nyström features by Newton's method (Chapelle, 2007)."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel_matrix(landmarks, landmarks)
    )
    is_stable = eigenvalues > MIN_EIGENVALUE
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    kernels = np.vstack(
        [
            _compute_sentence_kernels(sentences, clean_ids, landmarks),
            _compute_sentence_kernels(sentences, toxic_ids, landmarks),
            _compute_sentence_kernels(
                sentences, toxic_ids[::OBFUSCATION_INTERVAL], landmarks, disguised=True
            ),
        ]
    )
    features = kernels @ whitening
    labels = np.repeat(
        np.float32([-1, 1]), [len(clean_ids), len(kernels) - len(clean_ids)]
    )

    is_support = np.ones(len(labels), bool)
    for _ in range(NEWTON_STEPS):
        support_vectors = features[is_support]
        hessian = (
            support_vectors.T @ support_vectors
            + np.eye(support_vectors.shape[1]) / cost
        )
        weights = np.linalg.solve(
            hessian, support_vectors.T @ (labels[is_support] - BIAS)
        )
        margins = features @ weights.astype(np.float32) + BIAS
        was_support = is_support
        is_support = labels * margins < 1
        if (is_support == was_support).all() or not is_support.any():
            break
    return whitening @ weights


def _compute_sentence_kernels(
    sentences: Sentences,
    sentence_ids: np.ndarray,
    landmarks: pa.Array,
    disguised: bool = False,
) -> np.ndarray:
    """Return the sentence-by-landmark kernel matrix for the given sentences.

    If ``disguised`` is true, obfuscate each word first by inserting a digit.
    """
    codes, offsets = sentences.words_of(sentence_ids)
    words = sentences.vocabulary.take(codes)
    if disguised:
        insertions = (
            (word, i % (len(word) + 1)) for i, word in enumerate(words.to_pylist())
        )
        words = pa.array(f"{word[:pos]}0{word[pos:]}" for word, pos in insertions)
    words = words.dictionary_encode()
    kernels = compute_kernel_matrix(words.dictionary, landmarks)
    word_ids = words.indices.to_numpy()
    return np.stack(
        [kernels[ids].sum(axis=0) for ids in np.split(word_ids, offsets[1:-1])]
    )


def _build_calibration_features(
    sentences: Sentences, word_scores: np.ndarray
) -> np.ndarray:
    """Return each text's maximum and smoothed RMS sentence score, plus an intercept term."""
    sentence_scores = np.clip(sentences.sums(word_scores), 0, MAX_MARGIN - BIAS)
    text_ids = parent_indices(sentences.text_offsets)
    counts = np.diff(sentences.text_offsets)
    max_scores = np.zeros(len(counts))
    np.maximum.at(max_scores, text_ids, sentence_scores)
    rms_scores = np.sqrt(
        np.bincount(text_ids, sentence_scores**2, len(counts))
        / (counts + PRIOR_SENTENCES)
    )
    return np.column_stack([max_scores, rms_scores, np.ones(len(counts))])


def _fit_platt_scaling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to smoothed labels, following Platt (1999)."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    weights = np.zeros(features.shape[1])
    penalty = CALIBRATION_PENALTY * np.eye(len(weights))
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - targets) + penalty @ weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
