"""Tests that packed pieces cover both documents and sequences without gaps or overlaps."""

import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from covermill.llm.packing import assemble_sequences, pack_documents
from covermill.llm.queries import packed_pieces
from covermill.llm.tokens import DocumentEncoder, tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, random_text


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder.load(spark, tokenizer_path("word_bpe_49k.json"), end_id=2)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sort_and_check_pieces(pieces, sequence_length):
    """Return the pieces in sequence order, asserting that they are contiguous."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir, ids_of):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in rows}
    packed_counts = dict.fromkeys(expected, 0)
    for piece in sort_and_check_pieces(
        packed_pieces(spark, sample_dir).collect(), 4096
    ):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }


@pytest.mark.parametrize("partitions", [1, 20])
def test_edge_case_rows_round_trip(documents, encoder, ids_of, partitions):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(9_000, 0)]),
        (None, "no id"),
        *[(30, "twice")] * 2,
    ]
    pieces_df = pack_documents(documents(rows, partitions), encoder, 64)
    pieces = sort_and_check_pieces(pieces_df.collect(), 64)
    doc_numbers = np.cumsum([piece.start == 0 for piece in pieces])
    reconstructed = []
    for _, group in groupby(zip(doc_numbers, pieces), key=lambda pair: pair[0]):
        doc_pieces = [piece for _, piece in group]
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in doc_pieces), "<u4"
        ).tolist()
        reconstructed.append((doc_pieces[0].doc_id, token_ids))
    assert sorted(reconstructed, key=str) == sorted(
        [(i, ids_of(text)) for i, text in rows], key=str
    )


@pytest.mark.parametrize(("words", "last_length"), [(10, 8), (11, 4), (15, 8)])
def test_padding_stops_at_a_power_of_two(
    documents, encoder, ids_of, words, last_length
):
    token_ids = ids_of("a " * words)
    pieces_df = pack_documents(documents({7: "a " * words}), encoder, 8)
    first, last = sorted(
        assemble_sequences(pieces_df, pad_id=70_000, sequence_length=8).collect()
    )
    padded_ids = (token_ids + [70_000] * 8)[: 8 + last_length]
    assert np.frombuffer(first.ids + last.ids, "<u4").tolist() == padded_ids
    assert last.boundaries == [(0, len(token_ids) - 8, 7, 8)]


def test_handles_empty_input(documents, encoder):
    assert pack_documents(documents({}), encoder).collect() == []
