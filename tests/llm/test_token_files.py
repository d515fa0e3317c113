"""Round-trip tests for token ID bit packing, token files and token file directories."""

import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from covermill.llm.queries import stored_token_ids
from covermill.llm.token_files import read_token_files, write_token_files
from covermill.llm.token_format import (
    TokenFileError,
    TokenFileReader,
    TokenFileWriter,
    pack_bits,
    unpack_bits,
)
from covermill.llm.tokens import DocumentEncoder, tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, random_text


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder.load(spark, tokenizer_path("byte_bpe_50k.json"), end_id=2)


def expected_rows(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    start = 0
    for doc_id, text in sorted((i, text or "") for i, text in rows if i is not None):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def make_token_file_bytes(ids, bits, block_ids):
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, bits, block_ids)
    for doc_id, chunk in enumerate(np.array_split(ids, 7)):
        writer.add(np.array([doc_id]), chunk, np.array([0, len(chunk)]))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_little_endian_integer_encoding(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(0, 2**bits, count, dtype=np.uint32)
        ids[:1] = 2**bits - 1
        expected_int = sum(
            int(value) << bits * position for position, value in enumerate(ids)
        )
        packed = pack_bits(ids, bits)
        assert packed == expected_int.to_bytes((count * bits + 7) // 8, "little")
        assert np.array_equal(unpack_bits(packed, bits, count), ids)


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], np.uint32), 3)


def test_reads_arbitrary_token_ranges():
    ids = np.arange(40, dtype=np.uint32) * 51
    reader = TokenFileReader(
        pa.BufferReader(make_token_file_bytes(ids, bits=11, block_ids=9))
    )
    for start in range(40):
        for end in range(start + 1, 41):
            assert np.array_equal(reader.read(start, end), ids[start:end])
    with pytest.raises(IndexError):
        reader.read(0, 41)


def test_detects_corruption_per_block():
    # Simulate corruption by overwriting the first byte.
    content = (
        b"\xff"
        + make_token_file_bytes(np.arange(40, dtype=np.uint32), bits=6, block_ids=8)[1:]
    )
    reader = TokenFileReader(pa.BufferReader(content))
    assert reader.read(8, 10).tolist() == [8, 9]
    with pytest.raises(TokenFileError, match="block 0"):
        reader.read(7, 10)
    with pytest.raises(TokenFileError):
        TokenFileReader(pa.BufferReader(content[:-1]))


def test_sample_corpus_uses_16_bits_per_token(spark, sample_dir, output_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_rows(rows)]
    assert sorted(stored_token_ids(spark, sample_dir, output_dir).collect()) == expected
    stored_bytes = sum(
        file.stat().st_size for file in Path(output_dir).rglob("*.tokens")
    )
    assert stored_bytes / sum(row[2] for row in expected) == pytest.approx(2, rel=0.02)


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, documents, encoder, output_dir, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-4, "b"),
        (-4, "a"),
        (2**62, random_text(30_000, 0)),
    ]
    write_token_files(documents(rows), output_dir, encoder, max_file_ids=2)
    expected = list(expected_rows(rows))
    assert read_token_files(spark, output_dir).sort("start").collect() == expected
    filtered_rows = (
        read_token_files(spark, output_dir, doc_ids=[5, 0, 2**62, 99])
        .sort("start")
        .collect()
    )
    assert filtered_rows == [row for row in expected if row[0] in (0, 5, 2**62)]


def test_ignores_files_from_failed_task_attempts(spark, documents, encoder, output_dir):
    class FailOnceEncoder(DocumentEncoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")
            return DocumentEncoder.encode(self, texts)

    rows = [(1, "one"), (2, "two")]
    write_token_files(
        documents(rows), output_dir, FailOnceEncoder(encoder.definition, 2)
    )
    assert len(list(Path(output_dir).rglob("*.tokens"))) > 1
    assert read_token_files(spark, output_dir).sort("start").collect() == list(
        expected_rows(rows)
    )


def test_empty_input(spark, documents, encoder, output_dir):
    write_token_files(documents({}), output_dir, encoder)
    assert read_token_files(spark, output_dir).collect() == []
