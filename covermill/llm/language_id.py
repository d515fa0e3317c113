"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: they share their hash functions, and slot ``s`` holds bit ``s`` of every
language. The AND of an n-gram's slots is therefore the mask of all languages that contain it. The
predicted language is the one with the most hits in a text, after correcting for each filter's
false positive rate.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.arrays import constant_array
from covermill.llm.corpus import (
    sanitized_text,
    select_with_replacements,
    select_texts,
    unique_column_name,
)
from covermill.llm.hashing import GOLDEN_GAMMA, mix64
from covermill.llm.ragged import lengths_to_bounds, row_numbers, run_starts
from covermill.llm.tasks import (
    Batches,
    Columns,
    chunk_batches,
    map_batches,
    prepare_session,
)
from covermill.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unigrams distinguish scripts; longer n-grams distinguish languages that share a script.
_NGRAM_LENGTHS = (1, 3, 4, 5)

# Each 64-bit hash yields three slot indices. The filters take 2 MB per eight languages.
_SLOT_BITS = 21
_SLOT_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)
_SLOTS = 1 << _SLOT_BITS

# In a large corpus, quotations make every n-gram appear in every language. An n-gram is therefore
# added to a filter only if it meets both a minimum frequency, which also bounds the filter's fill
# ratio, and a minimum ratio to its highest frequency in any language.
_MIN_FREQUENCY = 2e-6
_MIN_RATIO_TO_MAX_FREQUENCY = 0.25

# Number of characters hashed per chunk.
_STEP = 1 << 18

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters, one per language.

    Attributes:
        languages: Language labels, most frequent first.
        planes: One row of slots for every eight languages; language ``i`` is bit ``i % 8``.
    """

    languages: tuple[str, ...]
    planes: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.planes
        ]
        return (np.ravel(set_bits)[: len(self.languages)] / _SLOTS) ** len(_SLOT_SHIFTS)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and score, the estimated fraction of matching n-grams."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        hits, ngram_counts = self._count_hits(texts)
        fp_rates = self.false_positive_rates
        scores = (
            (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / (1 - fp_rates)
        ).clip(0, 1)
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return np.where(ngram_counts > 0, predictions, UNDETERMINED), scores.max(axis=1)

    def _count_hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hit counts per text and language, and the n-gram count per text."""
        mask_counts = np.zeros((len(self.planes), len(texts) * 256), np.int64)
        for row_indices, hashes in _extract_ngrams(texts):
            slots = [
                (hashes >> shift).view(np.int64) & (_SLOTS - 1)
                for shift in _SLOT_SHIFTS
            ]
            for counts, plane in zip(mask_counts, self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                counts += np.bincount(row_indices * 256 + masks, minlength=len(counts))
        counts_by_text = mask_counts.reshape(len(self.planes), len(texts), 256)
        hits = np.hstack(counts_by_text @ _BYTE_TO_BITS)[:, : len(self.languages)]
        return hits, counts_by_text[0].sum(axis=1)


def fit_language_filters(
    labelled: DataFrame, sample_bytes_per_language: int = 16 << 20
) -> LanguageFilters:
    """Fit language filters on the ``text`` and ``lang`` columns of labelled rows.

    Rows without a label or text are skipped. If no rows remain, every prediction is ``und``.

    Args:
        sample_bytes_per_language: Approximate limit on training text per language. Languages over
            the limit are downsampled by hashing whole texts. Duplicate texts count once.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` labels.
    """
    texts = labelled.select(F.col("lang").cast("string"), sanitized_text())
    texts = texts.where(F.col("lang").isNotNull() & (F.col("text") != ""))
    language_stats = (
        texts.groupBy("lang")
        .agg(
            F.sum(F.octet_length("text")).alias("bytes"),
            F.min(_sampling_hash()).alias("least_draw"),
        )
        .orderBy(F.desc("bytes"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"the rows have more than {MAX_LANGUAGES} language labels")
    languages = tuple(row.lang for row in language_stats)
    planes = np.zeros((-(-len(languages) // 8), _SLOTS), np.uint8)
    if languages:
        sample_rates = [
            max(sample_bytes_per_language / row.bytes, row.least_draw)
            for row in language_stats
        ]
        language_index = (
            F.array_position(constant_array(languages, "string"), F.col("lang")) - 1
        )
        indexed = texts.select(language_index.cast("int").alias("language"), "text")
        sample = indexed.where(
            _sampling_hash()
            <= F.get(constant_array(sample_rates, "double"), "language")
        )
        slots = _build_filter_slots(
            _select_frequent_ngrams(sample.distinct())
        ).toArrow()
        for plane, positions, masks in zip(*slots.columns):
            planes[plane.as_py(), positions.values.to_numpy()] = masks.values.to_numpy()
    return LanguageFilters(languages, planes)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the language with more
    training text. Rows with null or duplicate ids are included.
    """
    predict = partial(_predict, documents.sparkSession.sparkContext.broadcast(filters))
    return map_batches(
        select_texts(documents), predict, "doc_id long, lang_pred string, score double"
    )


def filter_identified_languages(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.6
) -> DataFrame:
    """Keep documents in a known language and fill null ``lang`` values with the prediction.

    Documents predicted as ``und`` or scoring below ``min_score`` are dropped. Rows are scored
    independently, without a shuffle, and all other columns are unchanged. The default threshold
    allows up to about half of a text to be quoted from another language.
    """
    prepare_session(documents.sparkSession)
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("string")
    def accepted_language(texts: pa.Array) -> pa.Array:
        accepted = []
        for batch in chunk_batches([pa.record_batch([texts], ["text"])], "text"):
            languages, scores = broadcast_filters.value.predict(batch["text"])
            is_accepted = (languages != UNDETERMINED) & (scores >= min_score)
            accepted.extend(np.where(is_accepted, languages, None))
        return pa.array(accepted, pa.string())

    prediction_column = unique_column_name(documents, "accepted")
    # Mark the UDF nondeterministic so Spark does not run it for both the filter and the projection.
    predicted = documents.withColumn(
        prediction_column, accepted_language.asNondeterministic()(sanitized_text())
    )
    identified = predicted.where(F.col(prediction_column).isNotNull())
    return select_with_replacements(
        identified, documents.columns, lang=F.coalesce("lang", prediction_column)
    )


def _sampling_hash() -> Column:
    """Hash the text to a value in [0, 1) for deterministic sampling."""
    return F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40


def _select_frequent_ngrams(sample: DataFrame) -> DataFrame:
    partial_counts = map_batches(
        sample.sortWithinPartitions("language"),
        _count_ngrams,
        "language int, ngram long, n long",
    )
    counts = materialize(
        partial_counts.groupBy("language", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    frequency = F.col("n") / F.col("total")
    # The broadcast table and each window partition are small: at most one row per language.
    with_max_frequency = counts.join(F.broadcast(totals), "language").withColumn(
        "greatest", F.max(frequency).over(Window.partitionBy("ngram"))
    )
    min_frequency = F.greatest(
        F.lit(_MIN_FREQUENCY), F.col("greatest") * _MIN_RATIO_TO_MAX_FREQUENCY
    )
    return with_max_frequency.where(frequency >= min_frequency).select(
        "language", "ngram"
    )


def _build_filter_slots(ngrams: DataFrame) -> DataFrame:
    """Return the non-empty slots and their masks, grouped by plane with up to 4,096 per row."""
    slots = [
        F.shiftrightunsigned("ngram", shift).bitwiseAND(_SLOTS - 1)
        for shift in _SLOT_SHIFTS
    ]
    bits = ngrams.select(
        F.shiftright("language", 3).alias("plane"),
        F.expr("shiftleft(1, language % 8)").alias("bit"),
        F.explode(F.array(*slots)).alias("slot"),
    )
    masks = bits.groupBy("plane", F.col("slot").cast("int")).agg(
        F.bit_or("bit").alias("mask")
    )
    return (
        masks.groupBy("plane", F.shiftright("slot", 12))
        .agg(F.collect_list(F.struct("slot", "mask")).alias("filled"))
        .select("plane", "filled.slot", "filled.mask")
    )


@cache
def _letter_lookup_table() -> np.ndarray:
    """Build a table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(np.char.isalpha(code_points.view("<U1")), code_points, 0)


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes of each word's n-grams. Word boundaries count as characters."""
    lowered = pc.utf8_lower(texts)
    joined = " ".join(["", *lowered.to_pylist(), ""])
    text_offsets = lengths_to_bounds(pc.utf8_length(lowered).to_numpy() + 1)
    # Process in chunks, even within one long text. Chunks overlap by the max n-gram length minus 1.
    for start in range(0, len(joined), _STEP):
        chunk = joined[start : start + _STEP + max(_NGRAM_LENGTHS) - 1]
        letters = _letter_lookup_table().take(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        )
        row_indices = row_numbers(np.diff(text_offsets.clip(start, start + _STEP)))
        for positions, hashes in _hash_ngrams(letters):
            yield row_indices.take(positions), hashes


def _hash_ngrams(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    is_letter = letters > 0
    hashes = letters.astype(np.uint64)
    within_word = is_letter
    for length in range(1, max(_NGRAM_LENGTHS) + 1):
        if length > 1:
            hashes = hashes[:-1] * GOLDEN_GAMMA + letters[length - 1 :]
        if length > 2:
            inner_is_letter = is_letter[length - 2 : -1]
            within_word = (
                inner_is_letter if length == 3 else within_word[:-1] & inner_is_letter
            )
        if length in _NGRAM_LENGTHS:
            positions = np.flatnonzero(within_word[:_STEP])
            yield positions, mix64(
                hashes.take(positions) * GOLDEN_GAMMA + np.uint64(length)
            )


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    for batch in chunk_batches(batches, "text"):
        languages = batch["language"].to_numpy()
        starts = run_starts(languages)
        for start, length in zip(starts, np.diff(starts, append=len(languages))):
            for _, hashes in _extract_ngrams(batch["text"].slice(start, length)):
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield np.full(len(ngrams), languages[start]), ngrams, counts


def _predict(
    filters: Broadcast[LanguageFilters], batches: Batches
) -> Iterator[Columns]:
    for batch in chunk_batches(batches, "text"):
        yield batch["doc_id"], *filters.value.predict(batch["text"])
