"""License notice detection with a paragraph-level classifier.

A multinomial logistic regression on sparse word n-grams distinguishes license families from each
other and from ordinary prose. It is trained on augmented copies of known notices and a bounded
sample of the corpus. Detected licenses with a low-confidence family are labelled ``unknown``. Each
finding is then compared with the notice templates for its family.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    explode,
    octet_length,
    split,
    struct,
    transform,
    when,
)

from dockpulse.llm.arrays import (
    run_start_mask,
    hash_ngrams,
    find_segment_ids,
    softmax,
    segment_sums,
)
from dockpulse.llm.batches import Columns, map_slices
from dockpulse.llm.frames import hashed_fraction, select_keyed_texts, text_or_empty
from dockpulse.llm.license_notices import NOTICES, UNKNOWN
from dockpulse.llm.texts import ALPHANUMERIC_WORDS, Texts, Words

SAMPLE_PARAGRAPHS = 2000
MIN_CONFIRM_SIMILARITY = 0.7

_NGRAM_WORDS = (1, 2, 3)
# Normalize all digits to 0 so that versions and years do not affect matching.
_WORD_TRANSLATION_TABLE = ALPHANUMERIC_WORDS.replace(b"0123456789", b"0" * 10)
_PREFILTER_BITS = 18

# Sampled paragraphs are used as negative examples unless they contain a licensing keyword.
_LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|creative ?commons|\bcc.?(by|0)|gpl\b"
_MAX_PROSE_BYTES = 2000

_EXAMPLES_PER_FAMILY = 300
_FRAGMENT_WORDS = 7
# Out-of-vocabulary placeholder: this word appears in no notice.
_FILLER_WORD = "etc"
_STEPS = 400
_STEP_EXAMPLES = 128
_LEARNING_RATE = 0.3
_CALIBRATION_STRIDE = 5
# Minimum precision among held-out notices that are assigned a family.
_MIN_FAMILY_PRECISION = 0.99

_FINDING_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)
_FINDING_TYPE = "struct<start: int, end: int, family: string, probability: double, similarity: double>"


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier and the n-gram templates used to confirm its findings.

    ``weights`` has one row per hash in ``vocabulary``, and a column for prose followed by one per
    entry in ``families``. ``templates`` has one multi-hot row over the vocabulary per notice.
    A family is reported as unknown if P(family | license) is below ``min_probability``.
    """

    families: tuple[str, ...]
    vocabulary: np.ndarray
    templates: np.ndarray
    template_families: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    min_probability: float = 0.5

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return class probabilities per paragraph: prose first, then each license family."""
        logits = segment_sums(self.weights[features], offsets) + self.bias
        return softmax(logits / self.temperature)

    def similarity(self, features: np.ndarray, family_idx: int) -> float:
        """Return the highest n-gram containment of any of the family's templates in a paragraph."""
        templates = self.templates[self.template_families == family_idx]
        return float((templates[:, features].sum(axis=1) / templates.sum(axis=1)).max())


def train_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier on ``notices`` and at most ``sample_paragraphs`` lines of the corpus.

    Lines of up to 2 kB are hash-sampled from ``docs``, which may be empty, as negative examples.
    ``notices`` maps each license family to its notice texts and must include ``unknown``.
    """
    sampled_docs = docs.filter(
        hashed_fraction(text_or_empty(docs), seed) * docs.count() <= sample_paragraphs
    )
    lines = sampled_docs.select(explode(split(text_or_empty(docs), "\n")).alias("line"))
    lines = lines.filter(octet_length("line").between(1, _MAX_PROSE_BYTES)).distinct()
    sample = lines.orderBy(hashed_fraction(col("line"), seed)).limit(sample_paragraphs)
    prose = [
        row.line
        for row in sample.collect()
        if not re.search(_LICENSE_KEYWORD_PATTERN, row.line)
    ]
    return fit_license_model(notices, prose, seed)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_CONFIRM_SIMILARITY
) -> DataFrame:
    """Classify every paragraph of each text. Paragraphs end at blank or sentence-ending lines.

    Returns ``doc_id``, ``n_paragraphs``, ``findings`` and ``license`` per row. Each finding has the
    paragraph's ``start`` and ``end`` byte offsets, a ``family``, its calibrated ``probability``,
    the ``similarity`` to the family's closest template, and ``confirmed``, which requires a known
    family and at least ``min_similarity``. ``license`` is the most probable confirmed family, with
    ties going to the earliest. It is ``unknown`` if no finding is confirmed, or null if none exist.

    Null and empty texts have no paragraphs, and long texts are not truncated. IDs are passed
    through, duplicate rows are preserved, and empty input produces empty output.
    """
    scan_fn = partial(_scan_batch, model=model)
    schema = f"doc_id bigint, n_paragraphs bigint, findings array<{_FINDING_TYPE}>"
    findings = transform(
        "findings",
        lambda finding: finding.withField(
            "confirmed",
            (finding.similarity >= min_similarity) & (finding.family != UNKNOWN),
        ),
    )
    scanned_df = map_slices(select_keyed_texts(docs), scan_fn, schema).withColumn(
        "findings", findings
    )
    sort_keys = transform(
        F.filter("findings", lambda finding: finding.confirmed),
        lambda finding: struct(
            -finding.probability, finding.start, finding.family.alias("family")
        ),
    )
    fallback = when(F.size("findings") > 0, UNKNOWN)
    return scanned_df.withColumn(
        "license", coalesce(array_min(sort_keys)["family"], fallback)
    )


def fit_license_model(
    notices: Mapping[str, Sequence[str]], prose: Sequence[str], seed: int = 0
) -> LicenseModel:
    """Fit and calibrate the classifier on per-family notices and non-license paragraphs."""
    rng = np.random.default_rng(seed)
    notice_texts = pa.array(
        [notice for variants in notices.values() for notice in variants]
    )
    vocabulary = np.unique(
        _hash_word_ngrams(Words.of(notice_texts, _WORD_TRANSLATION_TABLE))[1]
    )
    templates = _to_dense(
        *_extract_features(Words.of(notice_texts, _WORD_TRANSLATION_TABLE), vocabulary),
        len(vocabulary),
    )
    template_families = np.repeat(
        np.arange(len(notices)), [len(variants) for variants in notices.values()]
    )

    paragraphs, labels = _build_training_examples(notices, prose, rng)
    words = Words.of(pa.array(paragraphs), _WORD_TRANSLATION_TABLE)
    examples = _to_dense(*_extract_features(words, vocabulary), len(vocabulary))
    is_holdout = rng.integers(_CALIBRATION_STRIDE, size=len(labels)) == 0
    weights, bias = _train_classifier(
        examples[~is_holdout], labels[~is_holdout], len(notices) + 1, rng
    )
    model = LicenseModel(
        tuple(notices), vocabulary, templates, template_families, weights, bias
    )
    return _calibrate(model, examples[is_holdout] @ weights + bias, labels[is_holdout])


def _build_training_examples(
    notices: Mapping[str, Sequence[str]], prose: Sequence[str], rng: np.random.Generator
) -> tuple[list[str], np.ndarray]:
    """Return paragraphs and labels for prose, hard negatives and augmented notices."""
    prose = ["", *prose]
    notice_words = " ".join(
        notice for variants in notices.values() for notice in variants
    ).split()

    def sample_prose(probability: float) -> str:
        return prose[rng.integers(len(prose))] if rng.random() < probability else ""

    def sample_notice_words(count: int) -> str:
        return f" {_FILLER_WORD} ".join(
            notice_words[idx] for idx in rng.integers(len(notice_words), size=count)
        )

    hard_negatives = (
        f"{sample_prose(0.5)} {sample_notice_words(n % 6)}"
        for n in range(2 * _EXAMPLES_PER_FAMILY)
    )
    paragraphs = [*prose, *hard_negatives]
    labels = [0] * len(paragraphs)
    distinctive_words = _find_distinctive_words(notices)
    training_notices = {
        **notices,
        UNKNOWN: [*notices[UNKNOWN], *_build_generic_notices(notices)],
    }
    for label, variants in enumerate(training_notices.values(), start=1):
        for i in range(_EXAMPLES_PER_FAMILY):
            notice = _augment_notice(
                variants[i % len(variants)], distinctive_words, rng
            )
            paragraphs.append(f"{sample_prose(0.3)} {notice} {sample_prose(0.3)}")
            labels.append(label)
    return paragraphs, np.array(labels)


def _augment_notice(
    notice: str, distinctive_words: set[str], rng: np.random.Generator
) -> str:
    """Randomly crop a long notice, or mask a random word unless it is in ``distinctive_words``."""
    words = notice.split()
    if len(words) > 2 * _FRAGMENT_WORDS and rng.random() < 0.8:
        length = rng.integers(_FRAGMENT_WORDS, 2 * _FRAGMENT_WORDS)
        start = np.clip(rng.integers(len(words)) - length // 2, 0, len(words) - length)
        return " ".join(words[start : start + length])
    idx = rng.integers(len(words))
    if len(words) > 4 and _normalize_word(words[idx]) not in distinctive_words:
        words[idx] = _FILLER_WORD
    return " ".join(words)


def _find_distinctive_words(notices: Mapping[str, Sequence[str]]) -> set[str]:
    """Return the words that distinguish families: those used by at most a third of them."""
    family_words = (
        {_normalize_word(word) for word in " ".join(variants).split()}
        for variants in notices.values()
    )
    family_counts = Counter(word for words in family_words for word in words)
    return {
        word
        for word, count in family_counts.items()
        if count <= max(len(notices) / 3, 1)
    }


def _build_generic_notices(notices: Mapping[str, Sequence[str]]) -> list[str]:
    """Mask the distinctive words in mostly generic notices to simulate unknown licenses."""
    distinctive_words = _find_distinctive_words(notices)
    tokenized = (notice.split() for variants in notices.values() for notice in variants)
    masked = (
        [
            _FILLER_WORD if _normalize_word(word) in distinctive_words else word
            for word in words
        ]
        for words in tokenized
    )
    return [
        " ".join(tokens)
        for tokens in masked
        if len(tokens) >= 3 * max(tokens.count(_FILLER_WORD), 1)
    ]


def _normalize_word(word: str) -> str:
    return word.lower().strip(".,;:")


def _train_classifier(
    examples: np.ndarray, labels: np.ndarray, num_classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize log loss with minibatch AdaGrad and return the weights and bias."""
    inputs = np.column_stack([examples, np.ones(len(labels), bool)])
    targets = np.eye(num_classes)[labels]
    weights = np.zeros((inputs.shape[1], num_classes), np.float32)
    squared_grad_sum = np.ones_like(weights)
    for _ in range(_STEPS):
        batch_idx = rng.integers(len(labels), size=_STEP_EXAMPLES)
        batch = inputs[batch_idx].astype(np.float32)
        gradient = batch.T @ (softmax(batch @ weights) - targets[batch_idx]).astype(
            np.float32
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights[:-1], weights[-1]


def _calibrate(
    model: LicenseModel, logits: np.ndarray, labels: np.ndarray
) -> LicenseModel:
    """Tune the temperature for log loss and the family threshold for the target precision."""

    def log_loss(temperature: float) -> float:
        return -np.log(
            softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    temperature = min(np.geomspace(0.25, 4, 25).tolist(), key=log_loss)
    probs = softmax(logits[labels > 0, 1:] / temperature)
    order = np.argsort(-probs.max(axis=1))
    is_correct = (probs.argmax(axis=1) + 1 == labels[labels > 0])[order]
    meets_precision = np.cumsum(is_correct) >= _MIN_FAMILY_PRECISION * np.arange(
        1, len(is_correct) + 1
    )
    threshold = probs.max(axis=1)[order][meets_precision].min(initial=1.0)
    return replace(
        model, temperature=temperature, min_probability=max(float(threshold), 0.5)
    )


def _hash_word_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every word n-gram."""
    hashes = words.hashes()
    british_hash, american_hash = Words.of(
        pa.array(["licence license"]), _WORD_TRANSLATION_TABLE
    ).hashes()
    hashes[hashes == british_hash] = american_hash
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    remaining_words = words.bounds[rows + 1] - np.arange(len(rows))
    return (
        np.concatenate([rows[remaining_words >= size] for size in _NGRAM_WORDS]),
        np.concatenate(
            [
                hash_ngrams(hashes, size)[remaining_words >= size]
                for size in _NGRAM_WORDS
            ]
        ),
    )


def _extract_features(
    words: Words, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each paragraph's distinct n-gram vocabulary indices and their CSR row offsets."""
    rows, hashes = _hash_word_ngrams(words)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    shift = np.uint64(64 - _PREFILTER_BITS)
    prefilter[vocabulary >> shift] = True
    candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
    vocab_idx = np.searchsorted(vocabulary, hashes[candidates]) % len(vocabulary)
    packed_keys = np.sort(
        (rows[candidates] * len(vocabulary) + vocab_idx)[
            vocabulary[vocab_idx] == hashes[candidates]
        ]
    )
    rows, features = np.divmod(
        packed_keys[run_start_mask(packed_keys)], len(vocabulary)
    )
    return features, np.searchsorted(rows, np.arange(len(words.bounds)))


def _to_dense(
    features: np.ndarray, offsets: np.ndarray, num_features: int
) -> np.ndarray:
    dense = np.zeros((len(offsets) - 1, num_features), bool)
    dense[np.repeat(np.arange(len(dense)), np.diff(offsets)), features] = True
    return dense


def _split_paragraphs(texts: Texts) -> Texts:
    """Split texts after every blank or sentence-ending line, reusing the same byte buffer."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    prev_bytes = texts.data[newlines - 1]
    prev_bytes = np.where(
        prev_bytes == ord("\r"), texts.data[np.maximum(newlines - 2, 0)], prev_bytes
    )
    return Texts(
        texts.data,
        np.union1d(texts.bounds, newlines[np.isin(prev_bytes, list(b".!?\n"))] + 1),
    )


def _scan_batch(batch: pa.RecordBatch, model: LicenseModel) -> Columns:
    texts = Texts.of(batch["text"])
    paragraphs = _split_paragraphs(texts)
    rows = find_segment_ids(texts.bounds, paragraphs.bounds[:-1])
    words = Words.of(paragraphs.to_arrow(), _WORD_TRANSLATION_TABLE)
    features, offsets = _extract_features(words, model.vocabulary)
    probs = model.probabilities(features, offsets)

    findings = [[] for _ in range(len(batch))]
    for idx in np.flatnonzero(probs[:, 0] < 0.5):
        family_idx = probs[idx, 1:].argmax()
        license_prob = 1 - probs[idx, 0]
        family_name = model.families[family_idx]
        probability = probs[idx, family_idx + 1]
        if probability < model.min_probability * license_prob:
            family_name, probability = UNKNOWN, license_prob
        start, end = (
            paragraphs.bounds[idx : idx + 2] - texts.bounds[rows[idx]]
        ).tolist()
        similarity = model.similarity(
            features[offsets[idx] : offsets[idx + 1]], family_idx
        )
        findings[rows[idx]].append(
            (start, end, family_name, float(probability), similarity)
        )
    return {
        "doc_id": batch["doc"].field("id"),
        "n_paragraphs": np.bincount(rows[words.counts > 0], minlength=len(batch)),
        "findings": pa.array(findings, pa.list_(_FINDING_ARROW_TYPE)),
    }
