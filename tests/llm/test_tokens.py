"""Tests that piecewise encoding matches the reference tokenizer's IDs for the full text."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from covermill.llm import tokens
from covermill.llm.tokens import DocumentEncoder, tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, random_text

FRAGMENTS = [
    *"*=<>[^_|\u0338",
    *"aZéÉßÿÞ×İΣς日😀 \n\t\r\u00a0\u0085\u2003\u3000\u0301\x00\x1c.,;:!?()'-7",
    *[
        "  ",
        "\n\n",
        "'s",
        "'LL",
        " the",
        "The",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
    ],
]


def assert_matches_reference_tokenizer(spark, path, texts):
    encoder = DocumentEncoder.load(spark, str(path), end_id=2)
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    reference_encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    for text, actual, expected in zip(
        texts, np.split(ids, bounds[1:-1]), reference_encodings
    ):
        assert actual.tolist() == [*expected.ids, 2], repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
class TestKnownTokenizers:
    def test_sample_corpus(self, spark, sample_dir, name):
        texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
        assert_matches_reference_tokenizer(spark, tokenizer_path(name), texts)

    def test_token_boundary_edge_cases(self, spark, name):
        rng = random.Random(0)
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(30_000)
        ]
        assert_matches_reference_tokenizer(
            spark, tokenizer_path(name), texts + EDGE_CASE_TEXTS[1:]
        )

    @pytest.mark.parametrize("texts", [[], [""], ["", ""], ["a"]])
    def test_empty_and_single_character_input(self, spark, name, texts):
        assert_matches_reference_tokenizer(spark, tokenizer_path(name), texts)


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding(
    spark, tmp_path
):
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    assert_matches_reference_tokenizer(
        spark, tmp_path / "other.json", ["one, two.\nThree", "", "x"]
    )


def test_piece_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_PIECES", 100)
    encoder = tokens._PieceEncoder(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    for seed in range(20):
        encoder.encode(pa.array([random_text(50, seed)]))
        assert 50 <= len(encoder._known) <= 150
