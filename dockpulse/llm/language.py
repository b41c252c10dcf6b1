"""Language identification with averaged subword embeddings and a linear softmax classifier.

The model follows fastText (Joulin et al., 2017). It is trained with stochastic gradient descent on
a bounded sample, then scores full texts on the executors without a shuffle. Part of the sample is
held out to calibrate the probabilities and the two rejection criteria.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    explode,
    monotonically_increasing_id,
)

from dockpulse.llm.arrays import (
    counts_to_offsets,
    expand_segments,
    mix64,
    find_segment_ids,
    softmax,
    segment_sums,
)
from dockpulse.llm.batches import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    integers,
    map_slices,
    to_record_batch,
    slice_batches,
)
from dockpulse.llm.frames import hashed_fraction, stored
from dockpulse.llm.texts import LETTER_WORDS, Texts, Words

UNDETERMINED = "und"
SAMPLE_ROWS = 4000
MIN_SCORE = 0.65

_LETTER_PATTERN = r"\p{L}"
_SUBWORD_BYTES = (2, 3, 4, 5)
_BUCKET_BITS = 17
_EMBEDDING_DIM = 16

_STEPS, _STEP_TEXTS, _STEP_SUBWORDS = 600, 64, 32
_LEARNING_RATE = 2.0
_CALIBRATION_STRIDE = 5
# Short texts are the hardest to classify, so also calibrate on random excerpts of these sizes.
_EXCERPT_SUBWORDS = (8, 32, 128)

# Called per text with (output row indices, buckets, counts); returns the values for each row.
_MeasureFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier whose size depends only on the number of hash buckets and languages.

    ``logits`` is the embedding table times the softmax weights. Because the model is linear,
    averaging its rows is equivalent to applying the output layer to the mean embedding. ``known``
    flags buckets seen in training. Mean logits over ``n`` subwords are scaled by ``sharpness * n /
    (n + damping)``. A text is rejected if its fraction of known subwords is below ``min_known``.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    known: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.0
    min_known: float = 0.0

    def probabilities(
        self, logit_sums: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated probabilities from the logits summed over each text's subwords."""
        return softmax(
            self.sharpness
            * logit_sums
            / np.maximum(subword_counts + self.damping, 1)[:, None]
        )

    def predict(self, texts: pa.Array, min_score: float) -> Columns:
        """Return ``lang_pred``, ``score`` and ``rejected`` for an Arrow string array."""
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & (
            self.languages != (UNDETERMINED,)
        )
        words, word_ids, buckets, offsets = _extract_subwords(texts)
        subword_stats = np.column_stack([self.logits[buckets], self.known[buckets]])
        word_totals = np.column_stack(
            [segment_sums(subword_stats, offsets), np.diff(offsets)]
        )
        totals = segment_sums(word_totals[word_ids], words.bounds)
        logit_sums = totals[:, :-2]
        known_counts = totals[:, -2]
        subword_counts = totals[:, -1]
        probs = self.probabilities(logit_sums, subword_counts)
        score = probs.max(axis=1) * is_classifiable
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        return {
            "lang_pred": np.where(is_classifiable, predictions, UNDETERMINED),
            "score": score,
            "rejected": ~is_classifiable
            | (score < min_score)
            | (known_counts < self.min_known * subword_counts),
        }


def train_language_model(
    labelled_docs: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
) -> LanguageModel:
    """Train a model on at most ``sample_rows`` distinct, untruncated texts from ``labelled_docs``.

    Only ``text`` and ``lang`` are read. Sampling is hash-based with an equal quota per language, so
    it is independent of row order. Rows with a null language or no letters are ignored; if none
    remain, the model labels every text as undetermined. Training excerpts are extracted on the
    executors, so driver memory use does not depend on text length.
    """
    rows = labelled_docs.select(col("lang").cast("string"), col("text").cast("string"))
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    schema = "lang string, draw double, subwords bigint, buckets array<int>, counts array<int>"
    counts_df = map_slices(
        _draw_balanced_sample(rows, sample_rows, seed), _count_subwords, schema
    )
    return _fit_model(
        _TrainingSample(counts_df, sample_rows, np.random.default_rng(seed))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, calibrated probability ``score`` and ``rejected`` per row.

    The full text is the only model input. A text is rejected if it scores below ``min_score`` or
    has unusually few known subwords, e.g. in an unseen script. Null, empty and letterless texts are
    labelled ``und`` with score 0 and rejected. Ties are broken alphabetically by language. IDs are
    passed through, duplicate rows are preserved, and empty input produces empty output.
    """
    rows = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    return map_slices(
        rows, partial(_identify_batch, model=model, min_score=min_score), schema
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter out rows that :func:`identify_languages` rejects, leaving the columns unchanged."""
    return docs.mapInArrow(
        partial(_filter_identified, model=model, min_score=min_score), docs.schema
    )


def _identify_batch(
    batch: pa.RecordBatch, model: LanguageModel, min_score: float
) -> Columns:
    return {"doc_id": batch["doc_id"], **model.predict(batch["text"], min_score)}


def _filter_identified(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, min_score: float
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        yield batch.filter(~model.predict(batch["text"], min_score)["rejected"])


def _draw_balanced_sample(rows: DataFrame, sample_rows: int, seed: int) -> DataFrame:
    """Sample about ``sample_rows`` distinct rows, with a ``draw`` in [0, 1] for downsampling."""
    lang_counts = rows.groupBy("lang").agg(approx_count_distinct("text").alias("count"))
    # The sample cannot cover more languages than it has rows, which bounds the broadcast size.
    lang_counts = stored(lang_counts.orderBy(desc("count"), "lang").limit(sample_rows))
    quota = sample_rows / max(lang_counts.count(), 1)
    draw = hashed_fraction(col("text"), seed) * col("count") / quota
    candidates = rows.join(broadcast(lang_counts), "lang").withColumn("draw", draw)
    return candidates.filter("draw <= 1").select("lang", "draw", "text").distinct()


def _extract_subwords(
    texts: pa.Array,
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, their dictionary IDs, and subword buckets and offsets per distinct word."""
    words = Words.of(texts, LETTER_WORDS)
    encoded = words.spelled.to_arrow().dictionary_encode()
    vocabulary = Texts.of(encoded.dictionary)
    # Prepend a space so that every word has one on both sides as a boundary marker.
    padded = Texts(np.insert(vocabulary.data, 0, ord(" ")), vocabulary.bounds)
    sizes = np.array(_SUBWORD_BYTES)
    counts = np.maximum(vocabulary.lengths[:, None] + 2 - sizes, 0)
    segment_ids, positions = expand_segments(counts.ravel())
    subwords = padded.read(
        vocabulary.bounds[segment_ids // len(sizes)] + positions,
        sizes[segment_ids % len(sizes)],
    )
    buckets = (mix64(subwords) >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
    return (
        words,
        encoded.indices.to_numpy(),
        buckets,
        counts_to_offsets(counts.sum(axis=1)),
    )


def _count_subwords(batch: pa.RecordBatch) -> Columns:
    words, word_ids, buckets, bucket_offsets = _extract_subwords(batch["text"])
    word_idx, positions = expand_segments(np.diff(bucket_offsets)[word_ids])
    packed_keys = (
        find_segment_ids(words.bounds, word_idx) << _BUCKET_BITS
        | buckets[bucket_offsets[word_ids[word_idx]] + positions]
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    offsets = np.searchsorted(packed_keys >> _BUCKET_BITS, np.arange(len(batch) + 1))
    return {
        "lang": batch["lang"],
        "draw": batch["draw"],
        "subwords": segment_sums(counts, offsets),
        "buckets": pa.ListArray.from_arrays(offsets, packed_keys % (1 << _BUCKET_BITS)),
        "counts": pa.ListArray.from_arrays(offsets, counts),
    }


class _TrainingSample:
    """Sampled training texts. Subword counts grow with text length, so they stay on executors."""

    def __init__(self, counts_df: DataFrame, max_rows: int, rng: np.random.Generator):
        self._counted = stored(
            counts_df.withColumn("key", monotonically_increasing_id())
        )
        metadata_df = self._counted.drop("buckets", "counts").orderBy("draw", "lang")
        metadata = metadata_df.limit(max_rows).toArrow()
        self._keys, self._sizes = integers(metadata, "key", "subwords")
        self.langs = metadata["lang"].to_numpy()
        self.random = rng

    def places(self, text_idx: np.ndarray, size: int) -> np.ndarray:
        """Sample ``size`` random subword positions from each selected text."""
        return self.random.integers(
            0, self._sizes[text_idx][:, None], (len(text_idx), size)
        )

    def excerpts(self, text_idx: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the subword buckets at ``places``, which has one row of positions per text."""
        return self._measure(text_idx, partial(_subwords_at, places=places), "int")

    def totals(self, text_idx: np.ndarray, model: LanguageModel) -> np.ndarray:
        """Return the summed logits, known subword count and total subword count per full text."""
        return self._measure(
            text_idx, partial(_compute_logit_totals, model=model), "double"
        )

    def buckets(self, text_idx: np.ndarray) -> np.ndarray:
        """Return the distinct buckets that occur in the selected texts."""
        buckets_df = (
            self._counts_of(text_idx)
            .select(explode("buckets").alias("bucket"))
            .distinct()
        )
        return buckets_df.toArrow()["bucket"].to_numpy()

    def _counts_of(self, text_idx: np.ndarray) -> DataFrame:
        keys = pa.table({"key": np.unique(self._keys[text_idx])})
        keys_df = broadcast(self._counted.sparkSession.createDataFrame(keys))
        return self._counted.join(keys_df, "key", "left_semi").select(
            "key", "buckets", "counts"
        )

    def _measure(
        self, text_idx: np.ndarray, measure: _MeasureFn, element_type: str
    ) -> np.ndarray:
        schema = f"row bigint, values array<{element_type}>"
        keys = self._keys[text_idx]
        map_fn = partial(
            _measure_batches, keys=keys, measure=measure, schema=arrow_schema(schema)
        )
        results = (
            self._counts_of(text_idx)
            .mapInArrow(map_fn, schema)
            .toArrow()
            .sort_by("row")
        )
        return pc.list_flatten(results["values"]).to_numpy().reshape(len(text_idx), -1)


def _measure_batches(
    batches: Iterator[pa.RecordBatch],
    keys: np.ndarray,
    measure: _MeasureFn,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, buckets, counts in zip(*batch.columns):
            rows = np.flatnonzero(keys == key.as_py())
            values = measure(rows, buckets.values.to_numpy(), counts.values.to_numpy())
            yield to_record_batch({"row": rows, "values": list(values)}, schema)


def _subwords_at(
    rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray, places: np.ndarray
) -> np.ndarray:
    return buckets[find_segment_ids(counts_to_offsets(counts), places[rows])]


def _compute_logit_totals(
    rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray, model: LanguageModel
) -> np.ndarray:
    known_count = counts[model.known[buckets]].sum()
    return np.tile(
        [*(counts @ model.logits[buckets]), known_count, counts.sum()], (len(rows), 1)
    )


def _fit_model(sample: _TrainingSample) -> LanguageModel:
    known = np.zeros(1 << _BUCKET_BITS, bool)
    if not len(sample.langs):
        return LanguageModel(
            (UNDETERMINED,), np.zeros((len(known), 1), np.float32), known
        )
    languages, labels = np.unique(sample.langs, return_inverse=True)
    label_order = np.argsort(labels, kind="stable")
    is_holdout = (
        expand_segments(np.bincount(labels))[1] + 1
    ) % _CALIBRATION_STRIDE == 0
    train_idx = label_order[~is_holdout]
    holdout_idx = label_order[is_holdout]

    known[sample.buckets(train_idx)] = True
    logits = _train_sgd(sample, train_idx, labels) * known[:, None]
    model = LanguageModel(tuple(languages), logits, known)
    return (
        _calibrate(model, sample, holdout_idx, labels[holdout_idx])
        if len(holdout_idx)
        else model
    )


def _train_sgd(
    sample: _TrainingSample, text_idx: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Train embeddings and softmax weights on minibatches of excerpts and return their product."""
    rng = sample.random
    targets = np.eye(labels.max() + 1)
    embeddings = (
        rng.uniform(-1, 1, (1 << _BUCKET_BITS, _EMBEDDING_DIM)) / _EMBEDDING_DIM
    )
    weights = rng.normal(size=(_EMBEDDING_DIM, len(targets))) / np.sqrt(_EMBEDDING_DIM)
    lr_schedule = np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False)
    for lr, (batch, subwords) in zip(lr_schedule, _iter_minibatches(sample, text_idx)):
        hidden = embeddings[subwords].mean(axis=1)
        error = softmax(hidden @ weights) - targets[labels[batch]]
        np.subtract.at(
            embeddings, subwords, (lr / _STEP_SUBWORDS * error @ weights.T)[:, None]
        )
        weights -= lr / _STEP_TEXTS * hidden.T @ error
    return (embeddings @ weights).astype(np.float32)


def _iter_minibatches(
    sample: _TrainingSample, text_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return random text indices and excerpts per step, extracted in one pass over the sample."""
    batches, places = [], []
    for _ in range(_STEPS):
        batches.append(sample.random.choice(text_idx, _STEP_TEXTS))
        places.append(sample.places(batches[-1], _STEP_SUBWORDS))
    excerpts = sample.excerpts(np.concatenate(batches), np.concatenate(places))
    return zip(batches, np.split(excerpts, _STEPS))


def _calibrate(
    model: LanguageModel,
    sample: _TrainingSample,
    text_idx: np.ndarray,
    labels: np.ndarray,
) -> LanguageModel:
    """Set ``min_known`` and grid-search the logit scaling to minimize held-out log loss."""
    totals = sample.totals(text_idx, model)
    logit_sums, subword_counts = [totals[:, :-2]], [totals[:, -1]]
    places = np.hstack([sample.places(text_idx, size) for size in _EXCERPT_SUBWORDS])
    for excerpts in np.hsplit(
        sample.excerpts(text_idx, places), np.cumsum(_EXCERPT_SUBWORDS[:-1])
    ):
        logit_sums.append(model.logits[excerpts].sum(axis=1))
        subword_counts.append(np.full(len(text_idx), excerpts.shape[1]))
    y_true = np.tile(labels, len(logit_sums))
    logit_sums, subword_counts = np.concatenate(logit_sums), np.concatenate(
        subword_counts
    )

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logit_sums, subword_counts)[
            np.arange(len(y_true)), y_true
        ]
        return -np.log(probs + 1e-12).mean()

    known_fractions = totals[:, -2] / totals[:, -1]
    model = replace(model, min_known=float(np.quantile(known_fractions, 0.01)) / 2)
    candidates = [
        replace(model, sharpness=float(sharpness), damping=damping)
        for sharpness in np.geomspace(0.125, 8, 19)
        for damping in (0.0, 4.0, 16.0, 64.0)
    ]
    return min(candidates, key=log_loss)
