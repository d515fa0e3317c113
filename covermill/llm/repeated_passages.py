"""Find and remove passages duplicated across documents, using a sparse suffix array.

A *window* is an n-gram of ``min_words`` words. Its minimiser is the *seed* (a shorter n-gram inside
it) with the smallest hash. Identical windows select the same seed, so only suffixes that start at a
minimiser are needed, about one in fifteen:

1. Count minimisers across all documents. Drop those that occur in only one document before any
   words are shuffled.
2. Sort the remaining suffixes, each with the left and right context that its windows cover.
3. Compare adjacent suffixes to find how far each match extends to the left and right.

Barring hash collisions, the result is the same as comparing all pairs of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermill.llm.corpus import (
    WHITESPACE,
    select_texts_with_id,
    join_annotations,
    select_with_replacements,
    text_hash,
    unique_column_name,
    with_text_annotations,
)
from covermill.llm.hashing import hash_spans, hash_words
from covermill.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    run_starts,
    to_binary,
    to_padded_matrix,
)
from covermill.llm.tasks import (
    Batches,
    Columns,
    chunk_batches,
    rebatch_by_group,
    map_batches,
)
from covermill.operators.joins import lookup_join, get_shuffle_partitions
from covermill.sources.scratch import materialize

# Context words around a seed are shuffled as 32-bit hashes.
_WORD_DTYPE = np.dtype("<u4")

# Bounds on the hot-seed threshold, which is half the average number of suffixes per task. Up to
# that threshold, a seed's suffixes are sorted in a single task.
_LEAST_CROWD = 256
_GREATEST_CROWD = 65_536

_NO_DOCUMENT = np.iinfo(np.int64).max

_SUFFIX_SCHEMA = """
    doc_id long, text_hash int, word int, seed long, suffixes long, before binary, after binary
"""


@dataclass(frozen=True)
class _WindowLengths:
    """Lengths in words of a window, its seed, and the rest of the window (``slack``)."""

    window: int

    @property
    def seed(self) -> int:
        return max(1, self.window * 2 // 5)

    @property
    def slack(self) -> int:
        return self.window - self.seed


class _Minimisers(NamedTuple):
    """The seeds selected from a batch of texts, with their left and right context lengths."""

    row: np.ndarray
    word: np.ndarray
    seed: np.ndarray
    words_before: np.ndarray
    words_after: np.ndarray


def find_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Find the spans covered by windows of ``min_words`` words that also occur in another document.

    Words are split on ASCII whitespace, and ASCII letters match case-insensitively. Texts that are
    null, shorter than ``min_words`` or only repeat themselves yield no passages. Rows with a null
    id are ignored. Rows with the same id count as one document and are not compared with each
    other, but spans are reported separately for each of their texts.

    Returns:
        One row per maximal span: ``doc_id``; ``start_word`` and ``end_word``, 0-based and
        end-exclusive; ``is_copy``, true if the words occur in a document with a smaller id and
        false for their first occurrence; ``source_doc_id``, the smallest id of a document with any
        part of the span; and ``text_hash``, the hash of the text that the word offsets refer to.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    lengths = _WindowLengths(min_words)
    texts = select_texts_with_id(documents)
    minimisers = materialize(
        map_batches(
            texts,
            partial(_list_minimisers, lengths),
            "doc_id long, word int, seed long",
        )
    )
    shared_seeds = _find_shared_seeds(minimisers)
    total_suffixes, max_suffixes = shared_seeds.agg(
        F.sum("suffixes"), F.max("suffixes")
    ).first()
    suffixes_per_task = (total_suffixes or 0) // get_shuffle_partitions(texts)
    hot_threshold = min(max(suffixes_per_task // 2, _LEAST_CROWD), _GREATEST_CROWD)

    seed_positions = (
        lookup_join(minimisers, shared_seeds, on=["seed"], how="inner")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("word", "suffixes")).alias("wanted"))
    )
    suffixes = map_batches(
        join_annotations(texts, seed_positions, "doc_id", "inner").select(
            "*", text_hash()
        ),
        partial(_extract_suffixes, lengths),
        _SUFFIX_SCHEMA,
    )
    if (max_suffixes or 0) <= hot_threshold:
        return _merge_overlapping_matches(_match_by_sorting(suffixes, lengths))
    suffixes = materialize(suffixes)
    is_hot = F.col("suffixes") > hot_threshold
    matches = _match_by_sorting(suffixes.where(~is_hot), lengths)
    return _merge_overlapping_matches(
        matches.unionByName(_match_hot_seeds(suffixes.where(is_hot), lengths))
    )


def remove_copied_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages that :func:`find_repeated_passages` marks as copies.

    Each word is removed with its trailing whitespace. All other text and columns are preserved.
    Texts that have changed since the passages were found are left untouched.
    """
    spans_to_remove = (
        passages.where("is_copy")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias(
                "cuts"
            )
        )
    )
    joined, annotation = with_text_annotations(documents, spans_to_remove)
    # Element 1 is the leading whitespace, so word i is element i + 2.
    words_col = unique_column_name(joined, "words")
    pattern = f"\\A[{WHITESPACE}]+|[^{WHITESPACE}]+[{WHITESPACE}]*"
    split_words = F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(pattern), 0)
    joined = joined.withColumn(words_col, F.when(annotation.isNotNull(), split_words))
    retained_spans = F.zip_with(
        F.array_prepend(annotation["cuts"]["end_word"], F.lit(-1).cast("long")),
        F.array_append(
            annotation["cuts"]["start_word"], F.size(words_col).cast("long") - 1
        ),
        lambda start, end: F.slice(
            words_col, (start + 2).cast("int"), (end - start).cast("int")
        ),
    )
    deduped_text = F.substr(F.array_join(F.flatten(retained_spans), ""), F.lit(2))
    return select_with_replacements(
        joined, documents.columns, text=F.coalesce(deduped_text, "text")
    )


def _find_shared_seeds(minimisers: DataFrame) -> DataFrame:
    seed_counts = minimisers.groupBy("seed").agg(
        F.count("*").alias("suffixes"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    return materialize(seed_counts.where("is_shared").drop("is_shared"))


def _choose_minimisers(
    words: np.ndarray, bounds: np.ndarray, lengths: _WindowLengths
) -> _Minimisers:
    seed_starts = np.arange(max(len(words) - lengths.seed + 1, 0))
    seeds = hash_spans(words, seed_starts, lengths.seed)
    # Pack the position into the low 32 bits so the minimum also gives the argmin (leftmost on ties).
    min_keys = (seeds >> 32 << 32) | seed_starts.view(np.uint64)
    width = 1
    while width <= lengths.slack:
        step = min(width, lengths.slack + 1 - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step

    window_starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - lengths.window + 1, 0)
    )
    min_positions = min_keys[window_starts].astype(np.uint32).astype(np.int64)
    first = run_starts(min_positions)
    last = first + np.diff(first, append=len(min_positions)) - 1
    word_idx = min_positions[first]
    row = np.searchsorted(bounds, word_idx, side="right") - 1
    before = word_idx - window_starts[first]
    after = window_starts[last] + lengths.slack - word_idx
    return _Minimisers(row, word_idx, seeds[word_idx].view(np.int64), before, after)


def _list_minimisers(lengths: _WindowLengths, batches: Batches) -> Iterator[Columns]:
    for batch in chunk_batches(batches, "text"):
        words, bounds = hash_words(batch["text"])
        minimisers = _choose_minimisers(words, bounds, lengths)
        yield batch["doc_id"].take(minimisers.row), minimisers.word - bounds[
            minimisers.row
        ], minimisers.seed


def _extract_suffixes(lengths: _WindowLengths, batches: Batches) -> Iterator[Columns]:
    """Yield the suffixes at shared seeds, with their left context (reversed) and right context."""
    for batch in chunk_batches(batches, "text"):
        words, bounds = hash_words(batch["text"])
        minimisers = _choose_minimisers(words, bounds, lengths)
        counts = _seed_suffix_counts(batch["wanted"], bounds)[minimisers.word]
        minimisers = _Minimisers(*(values[counts > 0] for values in minimisers))
        short_hashes = words.astype(_WORD_DTYPE)
        before = short_hashes[
            -concat_ranges(1 - minimisers.word, minimisers.words_before)
        ]
        after = short_hashes[
            concat_ranges(minimisers.word + lengths.seed, minimisers.words_after)
        ]
        yield (
            batch["doc_id"].take(minimisers.row),
            batch["text_hash"].take(minimisers.row),
            minimisers.word - bounds[minimisers.row],
            minimisers.seed,
            counts[counts > 0],
            to_binary(before, lengths_to_bounds(minimisers.words_before)),
            to_binary(after, lengths_to_bounds(minimisers.words_after)),
        )


def _seed_suffix_counts(seed_positions: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Return the suffix count of the shared seed starting at each word, or 0 if there is none."""
    entries_per_row = seed_positions.value_lengths().to_numpy()
    entries = seed_positions.flatten()
    word_idx = (
        np.repeat(bounds[:-1], entries_per_row) + entries.field("word").to_numpy()
    )
    # Rows with the same id share one position list, which may be out of bounds for a shorter text.
    in_bounds = word_idx < np.repeat(bounds[1:], entries_per_row)
    counts = np.zeros(bounds[-1], np.int64)
    counts[word_idx[in_bounds]] = entries.field("suffixes").to_numpy()[in_bounds]
    return counts


def _match_by_sorting(suffixes: DataFrame, lengths: _WindowLengths) -> DataFrame:
    by_seed = suffixes.drop("suffixes").repartition("seed")
    suffix_array = by_seed.sortWithinPartitions("seed", "after")
    schema = (
        "doc_id long, text_hash int, start_word long, end_word long, source_doc_id long"
    )
    return map_batches(suffix_array, partial(_extend_matches, lengths), schema)


def _extend_matches(lengths: _WindowLengths, batches: Batches) -> Iterator[Columns]:
    """Yield each sorted suffix's first-occurrence span and its span copied from other documents.

    All windows of a suffix contain its seed, so the windows of each kind form one contiguous span.
    """
    for suffixes, group_bounds in rebatch_by_group(batches, ["seed"]):
        doc_id = suffixes["doc_id"].to_numpy()
        word_idx = suffixes["word"].to_numpy()
        sources = _window_sources(suffixes, group_bounds, lengths.slack)
        for matched in (sources == doc_id[:, None], sources < doc_id[:, None]):
            matched &= sources != _NO_DOCUMENT
            has_match = matched.any(axis=1)
            left = lengths.slack - matched[has_match, ::-1].argmax(axis=1)
            right = lengths.slack - matched[has_match].argmax(axis=1)
            source = np.where(matched[has_match], sources[has_match], _NO_DOCUMENT).min(
                axis=1
            )
            start = word_idx[has_match] - left
            end = word_idx[has_match] + lengths.seed + right
            yield doc_id[has_match], suffixes["text_hash"].filter(
                has_match
            ), start, end, source


def _window_sources(
    suffixes: pa.RecordBatch, group_bounds: np.ndarray, slack: int
) -> np.ndarray:
    """Return each shared window's smallest document id, indexed by suffix and left context length.

    Two suffixes share a window if all adjacent pairs between them have a sufficient longest common
    prefix (LCP): of the right context in suffix order, and of the left in reversed-prefix order.
    """
    doc_id = suffixes["doc_id"].to_numpy()
    num_rows = suffixes.num_rows
    group_ids = np.repeat(
        np.arange(len(group_bounds) - 1, dtype=_WORD_DTYPE), np.diff(group_bounds)
    )
    before, words_before = _context_matrix(suffixes["before"], group_ids, slack)
    after, words_after = _context_matrix(suffixes["after"], group_ids, slack)
    prefix_order = np.argsort(
        before.view(f"S{before.strides[0]}").ravel(), kind="stable"
    )
    prefix_rank = np.argsort(prefix_order)
    left_lcp = _common_prefix_lengths(before[prefix_order])
    right_lcp = _common_prefix_lengths(after)

    sources = np.full((num_rows, slack + 1), _NO_DOCUMENT)
    for left in range(slack + 1):
        rows = np.flatnonzero((words_before >= left) & (words_after >= slack - left))
        left_run = np.cumsum(left_lcp < left)[prefix_rank[rows]]
        right_run = np.cumsum(right_lcp < slack - left)[rows]
        windows, window_idx = np.unique(
            left_run * (num_rows + 1) + right_run, return_inverse=True
        )
        min_doc_id = np.full(len(windows), _NO_DOCUMENT)
        np.minimum.at(min_doc_id, window_idx, doc_id[rows])
        is_shared = (
            np.bincount(
                window_idx, doc_id[rows] != min_doc_id[window_idx], len(windows)
            )
            > 0
        )
        sources[rows, left] = np.where(is_shared, min_doc_id, _NO_DOCUMENT)[window_idx]
    return sources


def _context_matrix(
    column: pa.Array, group_ids: np.ndarray, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = from_binary(column, _WORD_DTYPE)
    return np.column_stack(
        (group_ids, to_padded_matrix(words, bounds, slack))
    ), np.diff(bounds)


def _common_prefix_lengths(contexts: np.ndarray) -> np.ndarray:
    """Return each context's LCP with the previous one, in words, or -1 if their seeds differ."""
    prefix_matches = np.logical_and.accumulate(contexts[1:] == contexts[:-1], axis=1)
    return np.concatenate(([-1], prefix_matches.sum(axis=1) - 1))


def _match_hot_seeds(suffixes: DataFrame, lengths: _WindowLengths) -> DataFrame:
    """Find the same matches as :func:`_match_by_sorting` for seeds too skewed for one task.

    Identical suffixes are deduplicated, then each seed is expanded to its full windows, which are
    matched by hash. Aggregating the min and max document id per hash needs no sort.
    """
    suffixes = suffixes.withColumn("context", F.xxhash64("seed", "before", "after"))
    contexts = suffixes.groupBy("context", "seed", "before", "after").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    words_before, words_after = (
        (F.length(side) / _WORD_DTYPE.itemsize).cast("int")
        for side in ("before", "after")
    )
    left_lengths = F.sequence(lengths.slack - words_after, words_before)
    left = F.col("left")
    window_hash = F.xxhash64(
        "seed",
        F.substring("before", 1, left * _WORD_DTYPE.itemsize),
        F.substring("after", 1, (lengths.slack - left) * _WORD_DTYPE.itemsize),
    )
    windows = materialize(
        contexts.withColumn("left", F.explode(left_lengths)).select(
            "context", "left", "first", "last", window_hash.alias("window")
        )
    )
    sources = (
        windows.groupBy("window")
        .agg(F.min("first").alias("source_doc_id"), F.max("last").alias("last"))
        .where(F.col("source_doc_id") < F.col("last"))
        .drop("last")
    )
    extents = (
        lookup_join(windows.drop("first", "last"), sources, on=["window"], how="inner")
        .groupBy("context", "source_doc_id")
        .agg(F.max("left").alias("most_left"), F.min("left").alias("least_left"))
    )
    occurrences = suffixes.select(
        "context", "doc_id", "text_hash", F.col("word").cast("long")
    )
    return lookup_join(occurrences, extents, on=["context"], how="inner").select(
        "doc_id",
        "text_hash",
        (F.col("word") - F.col("most_left")).alias("start_word"),
        (F.col("word") - F.col("least_left") + lengths.window).alias("end_word"),
        "source_doc_id",
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within a text that have the same ``is_copy`` value."""
    matches = matches.withColumn("is_copy", F.col("source_doc_id") < F.col("doc_id"))
    group_keys = ["doc_id", "text_hash", "is_copy"]
    window_spec = Window.partitionBy(*group_keys).orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "opens", F.coalesce(F.col("start_word") > prev_max_end, F.lit(True))
    )
    return (
        flagged.withColumn("passage", F.count_if("opens").over(window_spec))
        .groupBy(*group_keys, "passage")
        .agg(
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
            F.min("source_doc_id").alias("source_doc_id"),
        )
        .select(
            "doc_id", "start_word", "end_word", "is_copy", "source_doc_id", "text_hash"
        )
    )
