"""Sequence packing: concatenate documents' token ids and split into fixed-length training sequences.

Only the last sequence can be partially filled. Finding the split points does not shuffle token ids:
each task counts its own tokens, and prefix sums over the task totals give the global offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.llm.corpus import select_texts
from covermill.llm.prefix_sums import partition_offset
from covermill.llm.ragged import to_binary
from covermill.llm.tasks import Batches, Columns, chunk_batches, map_batches
from covermill.llm.tokens import ENCODING_CHUNK_BYTES, TOKEN_ID, DocumentEncoder
from covermill.sources.scratch import materialize

SEQUENCE_LENGTH = 4096


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents in row order and split them into pieces at sequence boundaries.

    Null or empty text encodes to just the end-of-document token. Every row is packed, including
    rows with a null or duplicate id.

    Returns:
        One boundary record per piece: ``doc_id``; ``start``, the token offset in the document;
        ``length``; ``doc_tokens``; ``sequence_id`` and ``offset`` in that sequence, both 0-based;
        and ``ids``, as little-endian unsigned 32-bit integers.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one id")
    encoded = map_batches(
        select_texts(documents),
        partial(_encode_and_count, encoder),
        "doc_id long, local_start long, doc_tokens long, ids binary",
    )
    materialized = materialize(encoded.withColumn("part", F.spark_partition_id()))
    with_offsets = materialized.withColumn(
        "doc_start",
        partition_offset(materialized, "part", "doc_tokens") + F.col("local_start"),
    )

    doc_start = F.col("doc_start")
    doc_end = F.col("doc_start") + F.col("doc_tokens")
    first_seq, last_seq = (
        F.call_function("div", position, F.lit(sequence_length))
        for position in (doc_start, doc_end - 1)
    )
    sequence_start = F.col("sequence_id") * sequence_length
    piece_start = F.greatest(doc_start, sequence_start)
    start = piece_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - piece_start
    byte_offset, byte_count = (
        (n * TOKEN_ID.itemsize).cast("int") for n in (start, length)
    )
    return with_offsets.withColumn(
        "sequence_id", F.explode(F.sequence(first_seq, last_seq))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        F.substring("ids", byte_offset + 1, byte_count).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per sequence.

    Returns:
        ``sequence_id``, ``n_tokens``, ``boundaries`` (``offset``, ``length``, ``doc_id`` and
        ``start`` of each piece, for attention masks) and ``ids``. The ids are padded to
        ``sequence_length`` unless the token count is a power of two.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    is_power_of_two = F.bit_count("n_tokens") == 1
    padded_length = F.when(is_power_of_two, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
        F.rpad(ids, (padded_length * TOKEN_ID.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )


def _encode_and_count(encoder: DocumentEncoder, batches: Batches) -> Iterator[Columns]:
    offset = 0
    for batch in chunk_batches(batches, "text", ENCODING_CHUNK_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        yield batch["doc_id"], offset + bounds[:-1], np.diff(bounds), to_binary(
            ids, bounds
        )
        offset += len(ids)
