"""Language identification, including span-level labels for mixed-language text.

A word's script narrows its candidates to the languages that are written in it. Character n-grams
score the word for each candidate, and Viterbi decoding with a switch penalty labels the spans.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, create_map, lit, struct

from tallylake.llm import arrays
from tallylake.llm.arrays import TextBatch, WordBatch
from tallylake.llm.corpus import (
    unique_column_name,
    is_sampled,
    read_documents,
    sanitise_text,
)
from tallylake.llm.viterbi import decode_spans

UNDETERMINED = "und"

# Caps the model size: it takes half a megabyte per language and is sent to every executor.
MAX_LANGUAGES = 500

# Unicode ranges of the common scripts. All other letters are grouped into one extra script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)),
}
_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
_NUM_SCRIPTS = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
# Weight of the pooled distribution when smoothing each language's n-gram distribution.
_SMOOTHING = 0.02
# Scores are quantised to integers so that path ties are exact. Each word's contribution is capped.
_UNITS_PER_NAT = 256
_MAX_NATS_PER_WORD = 6


class LanguageModel(NamedTuple):
    """Languages in descending frequency order, with their n-gram weights and scripts."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray
    script_of: np.ndarray


def fit_languages(
    labelled_docs: DataFrame, examples_per_language: int = 10_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null label or no letters.

    A language with more than ``examples_per_language`` documents is downsampled to about that
    many, using a hash of ``doc_id`` and ``text``.
    """
    labelled_docs = labelled_docs.filter(col("lang").isNotNull())
    doc_counts = (
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different labels")
    fractions = [
        lit(x)
        for lang, count in doc_counts
        for x in (lang, examples_per_language / count)
    ]
    examples = labelled_docs.filter(
        is_sampled(create_map(*fractions)[col("lang")] if doc_counts else 0.0)
    )
    script_table = _script_table()
    sparse_counts = (
        examples.select("lang", sanitise_text().alias("text"))
        .mapInArrow(
            lambda batches: _count(batches, script_table),
            "lang string, cell long, n double",
        )
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(sparse_counts["lang"]).sort()
    counts = np.zeros((_NUM_FEATURES + _NUM_SCRIPTS, len(languages)), np.float32)
    counts[sparse_counts["cell"], pc.index_in(sparse_counts["lang"], languages)] = (
        sparse_counts["n"]
    )
    order = np.argsort(-counts[_NUM_FEATURES:].sum(axis=0), kind="stable")
    ngram_counts, script_counts = np.split(counts.take(order, axis=1), [_NUM_FEATURES])

    lang_probs = ngram_counts / ngram_counts.sum(axis=0)
    pooled_probs = lang_probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
    lift = np.divide(
        lang_probs, pooled_probs, out=np.ones_like(lang_probs), where=pooled_probs > 0
    )
    # N-grams of different lengths overlap, so average over the lengths to avoid overcounting.
    log_weights = np.log((1 - _SMOOTHING) * lift + _SMOOTHING) / _MAX_NGRAM_LENGTH
    return LanguageModel(
        languages.take(order).to_pylist(),
        np.rint(log_weights * _UNITS_PER_NAT).astype(np.int16),
        script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
        script_table,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``lang_spans``, using only ``text``.

    ``lang_pred`` is the language whose spans cover the most words; ties go to the more frequent
    language. ``score`` is its fraction of the words times its probability given those words; words
    in a script that no language uses only lower the fraction. Spans run from their first word to
    their last, as end-exclusive code point offsets. ``switch_penalty`` is the log-likelihood cost,
    in nats, of switching language.

    Null text, text with no letters, and any text scored by an empty model give ``und``, 0 and no
    spans. Rows are classified independently on their full text, so duplicates and other columns
    are preserved, and empty input gives empty output.
    """
    penalty = round(switch_penalty * _UNITS_PER_NAT)
    return arrays.with_arrow_columns(
        docs,
        sanitise_text(),
        "lang_pred string, score double, lang_spans array<struct<start int, end int, lang string>>",
        lambda texts: _identify_batch(TextBatch(texts), model, penalty),
        arrays.CHUNK_BYTES * 8 // max(len(model.languages), 8),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the unmodified rows in ``languages`` (default: any) scoring at least ``min_score``."""
    row_col = unique_column_name(docs, "row")
    allowed_languages = [
        lang for lang in model.languages if languages is None or lang in languages
    ]
    predictions = identify_languages(
        docs.select(struct("*").alias(row_col), "text"), model
    )
    is_accepted = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return predictions.filter(is_accepted).select(f"{row_col}.*")


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model trained without the holdout set."""
    docs = read_documents(spark, data_dir)
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out()))).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def _script_table() -> np.ndarray:
    characters = arrays.all_characters()
    table = np.full(len(characters), _OTHER_SCRIPT, np.uint8)
    for script, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in ranges:
            table[first : last + 1] = script
    table[~np.asarray(pc.utf8_is_alpha(characters))] = _NO_LETTER
    table[np.asarray(pc.match_substring_regex(characters, r"\p{M}"))] = _MARK
    return table


class _VocabularyChars:
    """The concatenated characters of a vocabulary, with a separator after each word."""

    def __init__(self, vocabulary: pa.Array, script_table: np.ndarray):
        vocab_batch = TextBatch(vocabulary)
        delimited_bytes = np.insert(vocab_batch.data, vocab_batch.bounds[1:], ord(" "))
        code_points = arrays.code_points(delimited_bytes.tobytes().decode())
        scripts = script_table.take(code_points)
        self.sizes = pc.utf8_length(vocabulary).to_numpy() + 1
        self.starts = arrays.sizes_to_bounds(self.sizes)[:-1]
        # Mixed-script words take the highest script id, as Latin letters appear in text of any script.
        self.scripts = np.maximum.reduceat(scripts, self.starts)
        self._letters = np.where(scripts == _NO_LETTER, 0, code_points).astype(
            np.uint64
        )

    def ngrams(self) -> Iterator[np.ndarray]:
        """For each length, yield the feature id of the n-gram ending at each character, or 0 if none."""
        is_letter = self._letters > 0
        hashes = np.ones_like(self._letters)
        is_complete = is_letter
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = (np.roll(hashes, 1) + self._letters) * np.uint64(
                0x9E3779B97F4A7C15
            )
            yield (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64) * is_complete
            is_complete = np.roll(is_complete & is_letter, 1) | (
                is_letter & (length == 1)
            )


def _count(
    batches: Iterator[pa.RecordBatch], script_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts per language; ``cell`` indexes n-gram features, then scripts."""
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES + _NUM_SCRIPTS))
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = totals[lang.as_py()]
            for chunk in arrays.chunks(arrays.estimate_sizes(texts)):
                words = WordBatch(TextBatch(texts[chunk]))
                vocab_chars = _VocabularyChars(words.vocabulary, script_table)
                frequencies = np.bincount(words.ids) * (vocab_chars.scripts > _MARK)
                counts[_NUM_FEATURES:] += np.bincount(
                    vocab_chars.scripts, frequencies, _NUM_SCRIPTS
                )
                frequencies = frequencies.repeat(vocab_chars.sizes)
                for features in vocab_chars.ngrams():
                    counts[1:_NUM_FEATURES] += np.bincount(
                        features, frequencies, _NUM_FEATURES
                    )[1:]
    for lang, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "cell": nonzero,
                "n": counts[nonzero],
            }
        )


def _score_words(
    vocab_chars: _VocabularyChars, model: LanguageModel, penalty: int
) -> np.ndarray:
    """Score each word per language, relative to the word's best candidate.

    A script mismatch costs more than two language switches.
    """
    char_scores = sum(
        model.weights.take(features, axis=0) for features in vocab_chars.ngrams()
    )
    scores = np.add.reduceat(char_scores, vocab_chars.starts, axis=0, dtype=np.int32)
    candidates = model.candidates[vocab_chars.scripts]
    min_score = -_MAX_NATS_PER_WORD * _UNITS_PER_NAT
    scores -= scores.max(axis=1, keepdims=True, where=candidates, initial=-(1 << 30))
    scores = np.where(
        candidates, np.maximum(scores, min_score), np.int32(min_score - 2 * penalty - 1)
    )
    return scores * candidates.any(axis=1, keepdims=True)


def _identify_batch(texts: TextBatch, model: LanguageModel, penalty: int) -> list:
    if not model.languages:
        span_type = pa.struct(
            {"start": pa.int32(), "end": pa.int32(), "lang": pa.string()}
        )
        defaults = (UNDETERMINED, 0.0, pa.scalar([], pa.list_(span_type)))
        return [pa.repeat(value, len(texts)) for value in defaults]

    words = WordBatch(texts)
    vocab_chars = _VocabularyChars(words.vocabulary, model.script_of)
    alpha_indices = np.flatnonzero((vocab_chars.scripts > _MARK).take(words.ids))
    word_ids = words.ids[alpha_indices]
    bounds = np.searchsorted(alpha_indices, words.bounds)
    scores = _score_words(vocab_chars, model, penalty).take(word_ids, axis=0)
    starts, ends, labels = decode_spans(scores, bounds, penalty)
    text_indices = np.searchsorted(bounds, starts, "right") - 1

    has_known_script = model.candidates.any(axis=1)[vocab_chars.scripts].take(word_ids)
    word_counts, logits = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(
        word_counts,
        (text_indices, labels),
        np.add.reduceat(has_known_script, starts, dtype=np.int64),
    )
    predictions = word_counts.argmax(axis=1)
    matches_prediction = labels == predictions[text_indices]
    span_logits = (
        np.add.reduceat(scores, starts, axis=0, dtype=np.int64) / _UNITS_PER_NAT
    )
    np.add.at(logits, text_indices[matches_prediction], span_logits[matches_prediction])
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    probability = odds[np.arange(len(texts)), predictions] / odds.sum(axis=1)

    num_words = np.diff(bounds)
    languages = pa.array([*model.languages, UNDETERMINED])
    return [
        languages.take(np.where(num_words > 0, predictions, len(model.languages))),
        word_counts.max(axis=1) / np.maximum(num_words, 1) * probability,
        arrays.struct_lists(
            np.searchsorted(starts, bounds),
            start=texts.offsets(words.starts[alpha_indices[starts]], text_indices),
            end=texts.offsets(words.ends[alpha_indices[ends - 1]], text_indices),
            lang=languages.take(labels),
        ),
    ]
