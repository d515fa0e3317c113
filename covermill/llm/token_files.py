"""Write a tokenised corpus to bit-packed files and read it back in full or by document id.

Each task encodes one range of document ids and streams it to its own files. The manifest has one
row per file, so global token offsets are prefix sums over the manifest alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.arrays import constant_array
from covermill.llm.corpus import select_texts_with_id
from covermill.llm.file_sets import (
    FileSet,
    attempt_file_names,
    commit_manifest,
    read_manifest,
    repartition_manifest,
)
from covermill.llm.prefix_sums import partition_offset
from covermill.llm.ragged import run_starts, to_binary
from covermill.llm.tasks import Batches, Columns, chunk_batches, map_batches
from covermill.llm.token_format import TokenFileReader, TokenFileWriter
from covermill.llm.tokens import ENCODING_CHUNK_BYTES, DocumentEncoder

_MANIFEST_SCHEMA = """
    file string, first_doc_id long, last_doc_id long, local_start long, n_tokens long
"""
_IDS_PER_READ = 1 << 20

# Writers and readers hold a file's document index in memory, at 16 bytes per document.
_MAX_FILE_DOCUMENTS = 1 << 21


def write_token_files(
    docs_df: DataFrame, path: str, encoder: DocumentEncoder, max_file_ids: int = 1 << 27
) -> None:
    """Tokenise documents and write the token ids to a new directory in ascending ``doc_id`` order.

    Null or empty text is encoded as just the end-of-document token. Rows with a null ``doc_id``
    cannot be ordered and are dropped. Rows with the same ``doc_id`` are all kept, ordered by text.

    Args:
        max_file_ids: Token count at which a task rolls over to a new file.
    """
    partitioned_df = select_texts_with_id(docs_df).repartitionByRange("doc_id")
    files = FileSet.at(docs_df.sparkSession, path)
    write = partial(_write_token_files, files, encoder, encoder.id_bits, max_file_ids)
    manifest_df = map_batches(
        partitioned_df.sortWithinPartitions("doc_id", "text"), write, _MANIFEST_SCHEMA
    )
    commit_manifest(manifest_df, path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read documents from a directory of token files. A corrupt block fails the query.

    Args:
        doc_ids: Read only these documents, skipping files and blocks that do not contain them.

    Returns:
        A DataFrame with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``
        (token ids as little-endian unsigned 32-bit integers).
    """
    manifest_df = read_manifest(spark, path)
    start = partition_offset(manifest_df, "part", "n_tokens") + F.col("local_start")
    if doc_ids is not None:
        first = F.col("first_doc_id")
        last = F.col("last_doc_id")
        requested_ids = constant_array(doc_ids, "bigint")
        manifest_df = manifest_df.where(
            F.exists(requested_ids, lambda doc_id: doc_id.between(first, last))
        )
    return map_batches(
        repartition_manifest(manifest_df.select("file", start.alias("start"))),
        partial(_read_token_files, FileSet.at(spark, path), doc_ids),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_token_files(
    files: FileSet,
    encoder: DocumentEncoder,
    bits: int,
    max_file_ids: int,
    batches: Batches,
) -> Iterator[Columns]:
    chunks = iter(chunk_batches(batches, "text", ENCODING_CHUNK_BYTES))
    offset = 0
    for first_chunk, name in zip(chunks, attempt_file_names(".tokens")):
        with files.create(name) as stream:
            writer = TokenFileWriter(stream, bits)
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"].to_numpy(), *encoder.encode(chunk["text"]))
                if (
                    writer.id_count >= max_file_ids
                    or len(writer.doc_ids) >= _MAX_FILE_DOCUMENTS
                ):
                    break
            writer.finish()
        yield [name], [writer.doc_ids[0]], [writer.doc_ids[-1]], [offset], [
            writer.id_count
        ]
        offset += writer.id_count


def _read_token_files(
    files: FileSet, doc_ids: Sequence[int] | None, batches: Batches
) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with files.open(entry["file"]) as file:
            reader = TokenFileReader(file)
            for start, end in _document_runs(reader, doc_ids):
                offsets = reader.doc_bounds[start : end + 1]
                ids = to_binary(
                    reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield reader.doc_ids[start:end], entry["start"] + offsets[:-1], np.diff(
                    offsets
                ), ids


def _document_runs(
    reader: TokenFileReader, doc_ids: Sequence[int] | None
) -> Iterator[tuple[int, int]]:
    """Group a file's requested documents into contiguous index ranges small enough for one read."""
    indices = np.arange(len(reader.doc_ids))
    if doc_ids is not None:
        indices = indices[np.isin(reader.doc_ids, doc_ids)]
    starts = run_starts(
        indices - np.arange(len(indices)), reader.doc_bounds[indices] // _IDS_PER_READ
    )
    return zip(indices[starts], indices[starts] + np.diff(starts, append=len(indices)))
