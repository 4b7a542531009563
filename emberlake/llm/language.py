"""Language identification for whole texts and for spans within mixed-language texts.

A word's script restricts its candidates to the languages written in that script. Each candidate scores the word by its
character n-grams, and the Viterbi algorithm labels all words of a text jointly, with a penalty per language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, desc, lit, pmod, xxhash64

from emberlake.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
    build_struct_lists,
    sums,
)
from emberlake.llm.frames import nest_rows, select_texts, unnest_rows
from emberlake.llm.saving import read_arrays, write_arrays
from emberlake.llm.words import CHUNK_BYTES, Words, apply_text_udf, iter_text_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Inclusive Unicode ranges of each script. Letters outside all ranges are treated as one additional script.
SCRIPTS = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_N_SCRIPTS = len(SCRIPTS) + 1
_GRAM_BITS, _LONGEST_GRAM = 18, 5
_SPACE, _FIRST_MARK = 0x20, 0x300
# The fraction of a language's words above which it is considered to use a script, and the n-gram smoothing weight.
_SCRIPT_SHARE, _SMOOTHING = 0.01, 0.01
# Cap each word's penalty against a language, so that a single name or loanword does not create its own span.
_WORD_SCORE_LIMIT = 5.0


@dataclass(frozen=True)
class LanguageModel:
    """Log rates of hashed n-grams and script usage flags, with one row per language, most frequent language first."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, which :meth:`load` can read in any later application."""
        write_arrays(
            spark, path, **vars(self) | {"languages": np.array(self.languages, str)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = read_arrays(spark, path)
        return cls(**arrays | {"languages": tuple(arrays["languages"].tolist())})


def fit_language_model(
    docs: DataFrame, sample_per_language: int = 5000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a hash sample of about ``sample_per_language`` documents per language.

    N-grams are counted on the executors. Rows with a null ``lang`` or text contribute no features, and empty input
    produces a model with no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages (1 MB each).
    """
    labelled = select_texts(docs, lang=col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    sizes = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(lang for lang, _ in sizes)
    counts = np.zeros((len(sizes), 2**_GRAM_BITS + _N_SCRIPTS), np.float32)
    if languages:
        lang_idx = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
        is_sampled = (
            pmod(xxhash64("doc_id"), lit([size for _, size in sizes])[lang_idx])
            < sample_per_language
        )
        sample = labelled.filter(is_sampled).select("text", lang_idx.alias("language"))
        feature_counts = sample.mapInArrow(
            _count_features, "language long, feature long, n double"
        )
        language, feature, n = (
            feature_counts.groupBy("language", "feature").sum("n").toArrow().columns
        )
        counts[language.to_numpy(), feature.to_numpy()] = n.to_numpy()

    gram_counts, script_counts = np.split(counts, [2**_GRAM_BITS], axis=1)
    rates = gram_counts / np.maximum(gram_counts.sum(axis=1, keepdims=True), 1)
    rates += _SMOOTHING * rates.sum(axis=0) / max(len(languages), 1)
    uses_script = script_counts > _SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        languages, np.log(rates, out=rates, where=rates > 0), uses_script
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans``, replacing any existing columns with those names.

    Spans are zero-based ``[start, end)`` word ranges, each with a ``lang``, and cover the whole text. The prediction is
    the language with the most letters, with ties broken by training frequency. Its score, from 0 to 1, is its fraction
    of the letters times its probability on those words. Letters in a script that no language uses are not attributed
    to any language.

    A null text or one with no letters gets ``und``, a score of 0 and no spans, as does every text if the model has no
    languages. Only ``text`` is read, so duplicate rows get identical results and nulls in other columns have no effect.
    """
    if not 0 <= switch_penalty < np.inf:
        raise ValueError("switch_penalty must be finite and not negative")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    prediction = apply_text_udf(
        lambda chunk: _identify_chunk(
            chunk, LanguageModel(**broadcast_model.value), switch_penalty
        ),
        "lang_pred string, lang_score double, lang_spans array<struct<start: int, end: int, lang: string>>",
        chunk_bytes=CHUNK_BYTES * 4 // max(len(model.languages), 4),
    )
    output_columns = ("lang_pred", "lang_score", "lang_spans")
    return unnest_rows(
        nest_rows(docs, found=prediction),
        **{name: col("found")[name] for name in output_columns},
    )


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximise total ``scores[label, word]`` minus switch penalties, for concatenated texts.

    Each step is vectorised across texts. Texts are sorted longest first, so the active ones always form a prefix.
    """
    n_active = np.bincount(concat_ranges(0, lengths))
    steps = list(
        zip(
            lengths_to_bounds(n_active).tolist(),
            lengths_to_bounds(n_active)[1:].tolist(),
            n_active[1:].tolist(),
        )
    )
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = lengths_to_bounds(n_active)[concat_ranges(0, lengths)] + np.repeat(
        rank, lengths
    )
    # Score of the best path to each label, relative to the best path overall.
    path_scores = np.empty_like(scores, order="C")
    path_scores[:, packed_idx] = scores - scores.max(axis=0)
    for prev_start, start, count in steps:
        current = path_scores[:, start : start + count]
        current += np.maximum(
            path_scores[:, prev_start : prev_start + count], -switch_penalty
        )
        current -= current.max(axis=0)
    labels = path_scores.argmax(axis=0)
    keep_label = path_scores >= -switch_penalty
    word_idx = np.arange(len(packed_idx))
    for prev_start, start, count in reversed(steps):
        next_labels = labels[start : start + count]
        current = slice(prev_start, prev_start + count)
        np.copyto(
            labels[current],
            next_labels,
            where=keep_label[next_labels, word_idx[current]],
        )
    return labels[packed_idx]


class _WordFeatures:
    """Features of each distinct word: its number of ``letters``, the ``script`` of its first letter and its n-grams."""

    def __init__(self, words: Words):
        code_points = np.frombuffer(words.spelled().encode("utf-32-le"), "<u4")
        script_lookup = np.zeros(0x110000, np.uint8)
        for script_id, ranges in enumerate(SCRIPTS.values(), 1):
            for first, last in ranges:
                script_lookup[first : last + 1] = script_id
        is_letter = np.char.isalpha(code_points.view("<U1"))
        scripts = script_lookup[code_points]
        # In many scripts, vowel signs are part of a word without being letters. Other non-letters become spaces.
        self._symbols = np.where(
            is_letter | (scripts > 0) & (code_points >= _FIRST_MARK),
            code_points,
            _SPACE,
        )
        self.bounds = np.flatnonzero(code_points == _SPACE)
        self.letters = sums(is_letter[:-1], self.bounds)
        self.script = np.append(scripts[is_letter], 0)[
            lengths_to_bounds(self.letters)[:-1]
        ]

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash of the n-gram starting at each position, or 0 if there is none.

        An n-gram contains a letter and may have a space only at its start or end, so it never crosses a word boundary.
        """
        padded = np.append(self._symbols, [_SPACE] * _LONGEST_GRAM).astype(np.uint32)
        shifted = [
            padded[offset : offset + len(self._symbols) - 1]
            for offset in range(_LONGEST_GRAM)
        ]
        hashes = np.zeros_like(shifted[0])
        is_gram = shifted[0] != _SPACE
        for end_offset, symbols in enumerate(shifted):
            hashes = ((hashes ^ (hashes >> 15)) + symbols) * np.uint32(0x9E3779B1)
            if end_offset == 1:
                is_gram = is_gram | (symbols != _SPACE)
            elif end_offset > 1:
                is_gram = is_gram & (shifted[end_offset - 1] != _SPACE)
            yield (hashes >> (32 - _GRAM_BITS)) * is_gram


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for language in chunk["language"].unique().to_pylist():
            words = Words.of(
                pc.utf8_lower(
                    chunk["text"].filter(pc.equal(chunk["language"], language))
                )
            )
            features, word_counts = _WordFeatures(words), np.bincount(words.codes)
            weights = np.repeat(word_counts, np.diff(features.bounds))
            gram_counts = sum(
                np.bincount(hashes, weights * (hashes > 0), 2**_GRAM_BITS)
                for hashes in features.grams()
            )
            counts = np.append(
                gram_counts,
                np.bincount(
                    features.script, word_counts * (features.letters > 0), _N_SCRIPTS
                ),
            )
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(seen), language),
                    "feature": seen,
                    "n": 1.0 * counts[seen],
                }
            )


def _score_words(
    features: _WordFeatures, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's log-likelihood per language, relative to the best, and whether it has a candidate."""
    candidates = model.uses_script[:, features.script] & (features.letters > 0)
    has_candidate = candidates.any(axis=0)
    grams = [hashes.astype(np.intp) for hashes in features.grams()]
    # Each letter appears in n-grams of every length, so the sum overcounts it by the number of lengths.
    scores = [
        sums(sum(log_rates[hashes] for hashes in grams), features.bounds)
        for log_rates in model.gram_scores
    ]
    scores = np.array(scores) * has_candidate / _LONGEST_GRAM
    candidates |= ~has_candidate
    best_scores = scores.max(axis=0, where=candidates, initial=-np.inf)
    return (
        np.where(
            candidates, np.maximum(scores - best_scores, -_WORD_SCORE_LIMIT), -np.inf
        ),
        has_candidate,
    )


def _identify_chunk(
    chunk: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.RecordBatch:
    if not model.languages:
        model = LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, 1), np.float32),
            np.zeros((1, _N_SCRIPTS), bool),
        )
        chunk = pa.nulls(len(chunk), pa.string())
    words = Words.of(pc.utf8_lower(chunk))
    n_languages = len(model.languages)
    features = _WordFeatures(words)
    rows = parent_indices(words.lengths)
    bounds = words.bounds
    scores, has_candidate = _score_words(features, model)
    scores = scores.take(words.codes, axis=1)
    labels = viterbi(scores, words.lengths, switch_penalty)

    n_letters = sums(features.letters[words.codes], bounds)
    scored_letters = (features.letters * has_candidate)[words.codes]
    letters_by_lang = np.bincount(
        rows * n_languages + labels, scored_letters, len(chunk) * n_languages
    )
    letters_by_lang = letters_by_lang.reshape(len(chunk), n_languages)
    top_lang = letters_by_lang.argmax(axis=1)
    log_likelihoods = np.array(
        [sums(np.where(labels == top_lang[rows], row, 0), bounds) for row in scores],
        np.float64,
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    score = (
        letters_by_lang.max(axis=1)
        / np.maximum(n_letters, 1)
        * odds[top_lang, np.arange(len(chunk))]
        / odds.sum(axis=0)
    )

    names = pa.array([*model.languages, UNDETERMINED])
    runs = run_bounds(rows, labels)
    starts, ends = (
        offsets[n_letters[rows[runs[:-1]]] > 0] for offsets in (runs[:-1], runs[1:])
    )
    start, end = (
        (offsets - bounds[rows[starts]]).astype(np.int32) for offsets in (starts, ends)
    )
    spans = build_struct_lists(
        np.searchsorted(starts, bounds),
        start=start,
        end=end,
        lang=names.take(labels[starts]),
    )
    predicted = names.take(np.where(n_letters > 0, top_lang, n_languages))
    return pa.record_batch(
        {"lang_pred": predicted, "lang_score": score, "lang_spans": spans}
    )
