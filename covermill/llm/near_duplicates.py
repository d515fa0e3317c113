"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SetSketch per document and keep one representative per distinct shingle set.
2. Split the registers into LSH bands. Documents that match on a band share a bucket.
3. Within each bucket, prune dissimilar pairs using a likelihood estimate from the sketches.
   The remaining connected components are the candidate groups.
4. Build the full shingle sets and compare them within each candidate group. Only these exact
   comparisons produce the final links, so there are no false positives.

Steps 3 and 4 return spanning forests rather than all pairs; see :mod:`covermill.llm.group_links`.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.llm import set_sketch
from covermill.llm.components import document_components
from covermill.llm.corpus import (
    select_texts_with_id,
    join_annotations,
    select_with_replacements,
    with_annotations,
)
from covermill.llm.group_links import Comparison, link_within_groups
from covermill.llm.hashing import hash_spans, hash_words
from covermill.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    row_numbers,
    run_starts,
    to_binary,
)
from covermill.llm.tasks import Batches, Columns, chunk_batches, map_batches
from covermill.operators.joins import lookup_join
from covermill.sources.scratch import materialize

_SKETCH = np.dtype([("registers", "u1", set_sketch.REGISTERS), ("size", "<i8")])

# Probability that a pair exactly at the threshold shares no band. Drops sharply with similarity.
_MAX_FALSE_NEGATIVE_RATE = 5e-6


def find_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Label connected components of documents linked by Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. A text that is null or has no words has an empty
    set and is never linked. Shingles are compared by 64-bit hashes. Rows with a null id are
    ignored. Rows that share an id yield one row, with their maximum set size and minimum component.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the document's component,
        which may be its own) and ``kept`` (true for the document with that id).
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "expected a threshold above 0 and up to 1, and at least one word"
        )
    texts = select_texts_with_id(documents)
    schema = "doc_id long, n_shingles long, set_hash binary, sketch binary"
    doc_sketches = materialize(
        map_batches(texts, partial(_sketch_texts, shingle_words), schema)
    )
    distinct_sets = materialize(
        doc_sketches.where(F.col("n_shingles") > 0)
        .groupBy("set_hash", "sketch")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    sketch_payloads = distinct_sets.select("doc_id", F.col("sketch").alias("payload"))
    bucket_members = _bucket_members(distinct_sets, threshold).join(
        sketch_payloads, "doc_id"
    )
    candidate_edges = link_within_groups(
        bucket_members, partial(_compare_sketches, threshold)
    )
    candidate_groups = document_components(candidate_edges).toDF("doc_id", "group")
    candidate_sets = map_batches(
        join_annotations(texts, candidate_groups, "doc_id", "inner"),
        partial(_list_shingles, shingle_words),
        "group long, doc_id long, payload binary",
    ).where(F.length("payload") > 0)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    verified_edges = link_within_groups(
        candidate_sets, partial(_compare_sets, exact_threshold)
    )
    return _label_documents(doc_sketches, distinct_sets, verified_edges)


def remove_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one document per :func:`find_near_duplicates` component, with all its columns.

    Rows that share a kept id are deduplicated to one. Rows with a null id cannot be identified and
    are dropped.
    """
    labels = find_near_duplicates(documents, threshold, shingle_words)
    rows_per_id = select_texts_with_id(documents).groupBy("doc_id").count()
    kept_id_counts = materialize(
        rows_per_id.join(labels.where("kept"), "doc_id", "left_semi")
    )
    joined, annotation = with_annotations(documents, kept_id_counts, "doc_id")
    unique_id_rows, duplicate_id_rows = (
        select_with_replacements(joined.where(condition), documents.columns)
        for condition in (annotation["count"] == 1, annotation["count"] > 1)
    )
    if kept_id_counts.where(F.col("count") > 1).isEmpty():
        return unique_id_rows
    return unique_id_rows.unionByName(duplicate_id_rows.dropDuplicates(["doc_id"]))


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text bounds."""
    word_hashes, bounds = hash_words(texts)
    word_counts = np.diff(bounds)
    lengths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    shingles = hash_spans(
        word_hashes, concat_ranges(bounds[:-1], counts), np.repeat(lengths, counts)
    )
    bounds = lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    unique_indices = run_starts(shingles, row_numbers(counts))
    return shingles[unique_indices], np.searchsorted(unique_indices, bounds)


def _sketch_texts(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in chunk_batches(batches, "text"):
        shingles, bounds = shingle_sets(batch["text"], shingle_words)
        sketches = np.empty(batch.num_rows, _SKETCH)
        sketches["registers"] = set_sketch.sketch_sets(shingles, bounds)
        sketches["size"] = np.diff(bounds)
        set_hashes = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(bounds)
        ]
        packed = to_binary(
            sketches.view(np.uint8), np.arange(len(bounds)) * _SKETCH.itemsize
        )
        yield batch["doc_id"], np.diff(bounds), set_hashes, packed


def _list_shingles(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in chunk_batches(batches, "text"):
        payloads = to_binary(*shingle_sets(batch["text"], shingle_words))
        yield batch["group"], batch["doc_id"], payloads


def _bucket_members(distinct_sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``group`` and ``doc_id`` for the LSH buckets with more than one document."""
    band_width = set_sketch.registers_per_band(threshold, _MAX_FALSE_NEGATIVE_RATE)
    band_hashes = [
        F.xxhash64(F.lit(start), F.substring("sketch", start + 1, band_width))
        for start in range(0, set_sketch.REGISTERS - band_width + 1, band_width)
    ]
    members = distinct_sets.select(
        "doc_id", F.explode(F.array(*band_hashes)).alias("group")
    )
    buckets = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members_hash"),
    )
    # Near duplicates collide in most bands, so deduplicate buckets with identical members.
    distinct_buckets = (
        buckets.where(F.col("size") > 1)
        .groupBy("size", "members_hash")
        .agg(F.min("group").alias("group"))
    )
    return lookup_join(
        members,
        materialize(distinct_buckets.select("group")),
        on=["group"],
        how="inner",
    )


def _compare_sketches(threshold: float, payloads: pa.Array) -> Comparison:
    sketches, _ = from_binary(payloads, _SKETCH)
    registers = sketches["registers"]
    sizes = sketches["size"]
    return lambda member, candidates: set_sketch.may_be_similar(
        registers[member],
        sizes[member],
        registers[candidates],
        sizes[candidates],
        threshold,
    )


def _compare_sets(threshold: Fraction, payloads: pa.Array) -> Comparison:
    hashes, bounds = from_binary(payloads, "<u8")
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    sizes = np.diff(bounds)

    def is_similar(member: int, candidates: np.ndarray) -> np.ndarray:
        in_member = np.zeros(len(unique_hashes), np.int32)
        in_member[shingle_ids[bounds[member] : bounds[member + 1]]] = 1
        start, end = candidates[0], candidates[-1] + 1
        matches = in_member.take(shingle_ids[bounds[start] : bounds[end]])
        intersection = np.add.reduceat(
            matches, bounds[start:end] - bounds[start], dtype=np.int32
        )
        intersection = intersection[candidates - start].astype(np.int64)
        union = sizes[member] + sizes[candidates] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    return is_similar


def _label_documents(
    doc_sketches: DataFrame, distinct_sets: DataFrame, edges: DataFrame
) -> DataFrame:
    labels = document_components(edges)
    min_ids = labels.groupBy("component").agg(F.min("node").alias("least"))
    min_id_by_node = lookup_join(labels, min_ids, on=["component"], how="inner")
    labelled = distinct_sets.join(
        min_id_by_node, F.col("doc_id") == F.col("node"), "left"
    )
    component_by_set = labelled.select(
        "set_hash", F.coalesce("least", "doc_id").alias("component_id")
    )
    return (
        lookup_join(doc_sketches.drop("sketch"), component_by_set, on=["set_hash"])
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
