"""Toxicity scoring with a bidirectional GRU over sliding windows of words.

Text is lowercased and tokenized into runs of letters and digits. Each word has word-level and character-level features:
a learned word embedding, a learned positional embedding of its first and last characters, and marker strengths, which
measure how strongly the word or any of its prefixes and suffixes indicates toxicity in the training set. The
character-level features let the network generalize to unseen inflections.

A text's score is the maximum over its windows. Labels are only available per document, so training likewise
backpropagates through each document's highest-scoring window.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    octet_length,
    xxhash64,
)

from emberlake.llm import gru
from emberlake.llm.arrays import (
    lengths_to_bounds,
    splitmix64,
    parent_indices,
    slices_by_size,
    rabin_karp,
    concat_ranges,
    is_duplicate,
    sums,
    hash_with_row,
)
from emberlake.llm.frames import nest_rows, select_texts_with_id, unnest_rows
from emberlake.llm.saving import read_arrays, write_arrays
from emberlake.llm.words import Words, apply_text_udf

WINDOW, STRIDE = 64, 48
_HIDDEN, _EMBEDDING = 16, 6
_HASH_BASE = 0xD1342543DE82EF95
# Prefix lengths, suffix lengths and embedded positions (negative ones count from the end), all in UTF-8 bytes.
_PREFIXES = range(3, 12)
_SUFFIXES = range(4, 7)
_PLACES = (0, 1, 2, 3, 4, 5, -2, -1)
_MIN_DOCUMENTS = 5
_WINDOWS_AT_ONCE = 256
_AT_ONCE = 2**16
_BATCH, _RATE, _EMBEDDING_RATE = 32, 0.02, 0.002


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: network weights, vocabulary hashes, and the hashes and strengths of the toxicity markers."""

    weights: gru.Weights
    vocabulary: pd.Index
    markers: pd.Index
    strengths: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so that a later application can restore it with :meth:`load`."""
        hashes = {
            "vocabulary": self.vocabulary.to_numpy(),
            "markers": self.markers.to_numpy(),
        }
        write_arrays(spark, folder, **self.weights, **hashes, strengths=self.strengths)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        weights = read_arrays(spark, folder)
        vocabulary, markers, strengths = (
            weights.pop(name) for name in ("vocabulary", "markers", "strengths")
        )
        return cls(weights, pd.Index(vocabulary), pd.Index(markers), strengths)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 2500,
    sample_bytes: int = 16 * 2**20,
    steps: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on a stratified sample of the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    The sample is selected by hash and collected to the driver. It is limited to ``sample_per_class`` whole documents
    per class and ``sample_bytes`` of text; documents larger than an eighth of ``sample_bytes`` are skipped. Scores are
    corrected for the true class prior. Other label values are ignored, and a document with both labels counts as toxic.
    If either class has no examples, the model predicts the smoothed toxic rate for every text, or nearly 0 if there are
    no labels at all.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("toxic").cast("int").alias("toxic"),
    )
    doc_labels = doc_labels.where("toxic IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_labels, n_toxic = doc_labels.agg(count("*"), count_if(col("toxic") == 1)).first()
    sample_key = xxhash64(lit(seed), "doc_id")
    text_bytes = octet_length("text")
    clean, toxic = (
        doc_labels.where(col("toxic") == label)
        .orderBy(sample_key)
        .limit(sample_per_class)
        for label in (0, 1)
    )
    running_window = (
        Window.partitionBy("toxic")
        .orderBy(sample_key, "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = (
        select_texts_with_id(docs)
        .join(broadcast(clean.union(toxic)), "doc_id")
        .where(text_bytes.between(1, sample_bytes // 8))
        .distinct()
        .withColumn("bytes", F.sum(text_bytes).over(running_window))
        .where(col("bytes") <= sample_bytes // 2)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("bytes", "ascending")])
    )
    prior = (n_toxic + 0.01) / (n_labels + 1)
    return _train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), prior, steps, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite the ``toxicity`` (0 to 1) and ``toxic_word`` columns.

    ``toxic_word`` is the word with the largest attention weight in the highest-scoring window, for manual review. Null
    texts and texts without words get 0 and null. Only ``text`` is read, so duplicate rows get identical scores and
    nulls in other columns have no effect.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    scores = apply_text_udf(
        lambda chunk: _score_chunk(chunk, ToxicityModel(**broadcast_model.value)),
        "toxicity double, word string",
    )
    return unnest_rows(
        nest_rows(docs, found=scores),
        toxicity=col("found.toxicity"),
        toxic_word=col("found.word"),
    )


def split_into_windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and starting word offset. The last window is aligned to the end of its text."""
    counts = np.where(lengths > 0, -(-np.maximum(lengths - WINDOW, 0) // STRIDE) + 1, 0)
    rows = parent_indices(counts)
    return rows, np.minimum(
        concat_ranges(0, counts) * STRIDE, np.maximum(lengths[rows] - WINDOW, 0)
    )


class _TokenizedTexts:
    """A batch of tokenized texts, with the ``hashes`` and ``characters`` features of each distinct word."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
        )
        self.words = Words.of(normalized)
        self.bounds = self.words.bounds
        word_bytes = np.frombuffer(self.words.spelled().encode(), np.uint8)
        spaces = np.flatnonzero(word_bytes == ord(" "))
        self.hashes = np.empty(
            (1 + len(_PREFIXES) + len(_SUFFIXES), len(spaces) - 1), np.uint64
        )
        self.characters = np.empty((len(_PLACES), len(spaces) - 1), np.int16)
        for word_slice in slices_by_size(np.diff(spaces), _AT_ONCE):
            self._spell(
                word_slice,
                word_bytes[spaces[word_slice.start] : spaces[word_slice.stop] + 1],
            )

    def _spell(self, word_slice: slice, word_bytes: np.ndarray) -> None:
        spaces = np.flatnonzero(word_bytes == ord(" "))
        left, right = spaces[:-1], spaces[1:]
        # Row 0 is the whole word. Spans include the adjacent spaces to distinguish prefixes, suffixes and whole words.
        starts = [left] * (1 + len(_PREFIXES)) + [
            np.maximum(right - size, left) for size in _SUFFIXES
        ]
        ends = (
            [right]
            + [np.minimum(left + size, right) for size in _PREFIXES]
            + [right] * len(_SUFFIXES)
        )
        self.hashes[:, word_slice] = rabin_karp(
            splitmix64(np.arange(256))[word_bytes],
            np.array(starts),
            np.array(ends) + 1,
            _HASH_BASE,
        )
        positions = np.array(
            [left + 1 + offset if offset >= 0 else right + offset for offset in _PLACES]
        )
        self.characters[:, word_slice] = (
            word_bytes[positions.clip(left, right)]
            + 256 * np.arange(len(_PLACES))[:, None]
        )

    def windows(
        self, rows: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word codes and a mask that is false for padding, both of shape (steps, windows)."""
        positions = self.bounds[rows] + starts + np.arange(WINDOW)[:, None]
        mask = positions < self.bounds[rows + 1]
        return self.words.codes[positions * mask], mask


def _embed(
    weights: gru.Weights,
    word: np.ndarray,
    characters: np.ndarray,
    strengths: np.ndarray,
) -> np.ndarray:
    """Build the input vector for each word. The trailing constant 1 provides each gate's bias term."""
    char_embeddings = sum(
        weights["characters"].take(char_ids, axis=0) for char_ids in characters
    ) / len(_PLACES)
    return np.hstack(
        [weights["words"][word], char_embeddings, strengths, np.ones((len(word), 1))],
        dtype=np.float32,
    )


def _read(
    weights: gru.Weights,
    vectors: np.ndarray,
    codes: np.ndarray,
    mask: np.ndarray,
    **options
) -> gru.ForwardPass:
    inputs = (vectors.take(codes, axis=0) * mask[..., None]).transpose(0, 2, 1)
    return gru.ForwardPass(weights, np.ascontiguousarray(inputs), mask, **options)


def _max_logit_windows(logits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the index of the highest-logit window for each text that has at least one window."""
    order = np.lexsort((-logits, rows))
    return order[np.unique(rows[order], return_index=True)[1]]


def _score_chunk(chunk: pa.Array, model: ToxicityModel) -> pa.RecordBatch:
    texts = _TokenizedTexts(chunk)
    marker_strengths = np.array(
        [model.strengths[model.markers.get_indexer(hashes)] for hashes in texts.hashes]
    )
    strengths = np.stack(
        [marker_strengths[0], marker_strengths[1:].max(axis=0)], axis=1
    )
    vectors = _embed(
        model.weights,
        model.vocabulary.get_indexer(texts.hashes[0]),
        texts.characters,
        strengths,
    )
    rows, starts = split_into_windows(texts.words.lengths)
    logits = np.empty(len(rows))
    top_words = np.empty(len(rows), np.int64)
    for offset in range(0, len(rows), _WINDOWS_AT_ONCE):
        batch = slice(offset, offset + _WINDOWS_AT_ONCE)
        codes, mask = texts.windows(rows[batch], starts[batch])
        forward = _read(model.weights, vectors, codes, mask)
        logits[batch], top_words[batch] = (
            forward.logits,
            codes[forward.attention.argmax(axis=0), np.arange(codes.shape[1])],
        )

    top_windows = _max_logit_windows(logits, rows)
    toxicity = np.zeros(len(chunk))
    word = np.full(len(chunk), -1)
    toxicity[rows[top_windows]], word[rows[top_windows]] = (
        gru.sigmoid(logits[top_windows]),
        top_words[top_windows],
    )
    return pa.record_batch(
        {
            "toxicity": toxicity,
            "word": texts.words.distinct.take(pa.array(word, mask=word < 0)),
        }
    )


def _train(
    sample: pa.Array, labels: np.ndarray, prior: float, steps: int, seed: int
) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    texts = _TokenizedTexts(sample)
    pa.default_memory_pool().release_unused()
    is_unique = _non_duplicate_mask(texts, labels)
    class_indices = [np.flatnonzero(is_unique & (labels == label)) for label in (0, 1)]
    vocabulary, markers, strengths = _fit_marker_features(texts, is_unique, labels)
    weights = gru.init_weights(rng, 2 * _EMBEDDING + 3, _HIDDEN)
    # Out-of-vocabulary words have index -1, so they share the last embedding row.
    weights["words"] = np.zeros((len(vocabulary) + 1, _EMBEDDING), np.float32)
    weights["characters"] = np.zeros((256 * len(_PLACES), _EMBEDDING), np.float32)
    vocab_indices = vocabulary.get_indexer(texts.hashes[0])
    optimiser = gru.Adam(weights)

    def run_forward(
        rows: np.ndarray, starts: np.ndarray, **options
    ) -> tuple[gru.ForwardPass, np.ndarray, np.ndarray]:
        codes, mask = texts.windows(rows, starts)
        pair_codes, unique_pairs = pd.factorize((2 * codes + labels[rows]).ravel())
        word, label = np.divmod(unique_pairs, 2)
        vectors = _embed(
            weights,
            vocab_indices[word],
            texts.characters[:, word],
            strengths[label, word],
        )
        return (
            _read(weights, vectors, pair_codes.reshape(codes.shape), mask, **options),
            codes,
            mask,
        )

    if not all(map(len, class_indices)):
        steps, weights["output"][:] = 0, 0
    for step in range(steps):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH // 2) for indices in class_indices]
        )
        rows, starts = split_into_windows(texts.words.lengths[batch])
        chunks = np.array_split(np.arange(len(rows)), -(-len(rows) // _WINDOWS_AT_ONCE))
        logits = np.concatenate(
            [
                run_forward(batch[rows[chunk]], starts[chunk])[0].logits
                for chunk in chunks
            ]
        )
        forward, codes, mask = run_forward(
            batch, starts[_max_logit_windows(logits, rows)], for_training=True
        )
        errors = (gru.sigmoid(forward.logits) - labels[batch]).astype(np.float32)
        grads, input_grads = forward.gradients(errors / _BATCH)
        codes, input_grads = codes[mask], input_grads.transpose(0, 2, 1)[mask]
        embedding_grads = {
            name: np.zeros_like(weights[name]) for name in ("words", "characters")
        }
        np.add.at(
            embedding_grads["words"], vocab_indices[codes], input_grads[:, :_EMBEDDING]
        )
        char_grads = input_grads[:, _EMBEDDING : 2 * _EMBEDDING] / len(_PLACES)
        np.add.at(embedding_grads["characters"], texts.characters[:, codes], char_grads)
        learning_rates = dict.fromkeys(grads, _RATE) | dict.fromkeys(
            embedding_grads, _EMBEDDING_RATE
        )
        optimiser.step(
            grads | embedding_grads,
            {name: lr * (1 - step / steps) for name, lr in learning_rates.items()},
        )

    # Batches are class-balanced, so correct the bias for the true class prior.
    weights["bias"] += np.log(prior / (1 - prior))
    return ToxicityModel(
        weights,
        vocabulary,
        markers.index,
        np.append(markers.to_numpy(), 0).astype(np.float32),
    )


def _non_duplicate_mask(texts: _TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that contain words and are not near-duplicates of earlier texts with the same label.

    Duplicates inflate document frequencies, which could turn any word into a toxicity marker.
    """
    shingle_counts = np.maximum(texts.words.lengths - 4, 0)
    keys = [np.zeros(0, np.uint64)]
    for chunk in slices_by_size(texts.words.lengths, _AT_ONCE):
        chunk_start, chunk_end = texts.bounds[[chunk.start, chunk.stop]]
        starts = concat_ranges(texts.bounds[chunk] - chunk_start, shingle_counts[chunk])
        hashes = rabin_karp(
            splitmix64(texts.words.codes[chunk_start:chunk_end]),
            starts,
            starts + 5,
            _HASH_BASE,
        )
        keys.append(
            hash_with_row(hashes, np.repeat(labels[chunk], shingle_counts[chunk]))
        )
    duplicate_mask = is_duplicate(np.concatenate(keys))
    return (texts.words.lengths > 0) & (
        2 * sums(duplicate_mask, lengths_to_bounds(shingle_counts)) <= shingle_counts
    )


def _fit_marker_features(
    texts: _TokenizedTexts, doc_mask: np.ndarray, labels: np.ndarray
) -> tuple[pd.Index, pd.Series, np.ndarray]:
    """Return the vocabulary of frequent words, the marker strengths, and the training inputs by label and word.

    Training inputs use leave-one-out counts, so a training text's features resemble those of an unseen text.
    """
    n_words = len(texts.words.distinct)
    rows = parent_indices(texts.words.lengths)
    row, word = np.divmod(
        pd.unique((rows * n_words + texts.words.codes)[doc_mask[rows]]), max(n_words, 1)
    )
    base_rate = (labels[doc_mask].sum() + 0.5) / (doc_mask.sum() + 1)
    markers = []
    inputs = np.zeros((2, n_words, 2), np.float32)
    for i, hashes in enumerate(texts.hashes):
        feature_codes, unique_hashes = pd.factorize(hashes)
        pairs = np.sort(row * n_words + feature_codes[word])
        doc_idx, feature_idx = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], max(n_words, 1)
        )
        clean, toxic = (
            np.bincount(
                2 * feature_idx + labels[doc_idx], minlength=2 * len(unique_hashes)
            )
            .reshape(-1, 2)
            .T
        )
        markers.append(
            pd.Series(_marker_strength(clean, toxic, base_rate), unique_hashes).loc[
                lambda strength: strength > 0
            ]
        )
        leave_one_out = np.array(
            [
                _marker_strength(clean - 1, toxic, base_rate),
                _marker_strength(clean, toxic - 1, base_rate),
            ]
        )
        inputs[:, :, min(i, 1)] = np.maximum(
            inputs[:, :, min(i, 1)], leave_one_out[:, feature_codes]
        )
        if i == 0:
            vocabulary = pd.Index(unique_hashes[clean + toxic >= _MIN_DOCUMENTS])
    return vocabulary, pd.concat(markers).groupby(level=0).max(), inputs


def _marker_strength(
    clean: np.ndarray, toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each feature's log Bayes factor from its clean and toxic document counts, scaled to 0..2.

    The factor compares "most documents with this feature are toxic" against "the feature is independent of the label".
    Factors below about 20 map to 0, because many thousands of words reach smaller values by chance.
    """
    rates = base_rate + (1 - base_rate) * np.array([[0.6], [0.97]])
    log_factors = toxic * np.log(rates / base_rate) + clean * np.log(
        (1 - rates) / (1 - base_rate)
    )
    return 2 * np.tanh(np.maximum(log_factors.max(axis=0) - 3, 0) / 12)
