"""Test token file round trips, and compare the encoder with running the tokenizer on full texts."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factmill.llm import queries, rans, tokenizing
from factmill.llm.token_files import TokenFiles
from tests.llm.corpus import documents, generate_words
from tests.support import assert_same_rows

_TEXT_FRAGMENTS = [
    *"ab Z09.,;!?'-%(_\n\r\t\x00\x1cé×ßàя中😀́\x85   　",
    " ",
    "\n",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def _encode_texts(tokenizer, texts, eos_id=0):
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def _build_expected_rows(doc_ids, encoded_docs):
    offsets = np.cumsum([0, *map(len, encoded_docs)]).tolist()
    return [
        (*row[:2], len(row[2]), np.array(row[2], "<u4").tobytes())
        for row in zip(doc_ids, offsets, encoded_docs)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(
    tokenizer_path, name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 64)
    tokenizer_json = Path(tokenizer_path).with_name(name).read_text(encoding="utf-8")
    encoder = tokenizing.TextEncoder(tokenizer_json, 9)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=60).map("".join),
            min_size=1,
        )
    )
    @settings(deadline=None, max_examples=400)
    def assert_encodings_match(texts):
        (token_ids, token_counts), expected = encoder.encode(
            pa.array(texts, pa.string())
        ), _encode_texts(tokenizer, texts, 9)
        assert token_ids.tolist() == sum(
            expected, []
        ) and token_counts.tolist() == list(map(len, expected))

    assert_encodings_match()


@pytest.mark.parametrize("count", [1, 33, rans.BLOCK_TOKENS, 3 * rans.BLOCK_TOKENS + 5])
@pytest.mark.parametrize("distinct", [1, 2, 200_000])
def test_rans_blocks_decode_independently(count, distinct):
    tokens = np.random.default_rng(count).integers(0, distinct, count).astype(np.uint32)
    frequency_table = rans.FrequencyTable.of(tokens)
    checkpoints, words = rans.encode(tokens, frequency_table)
    assert np.array_equal(rans.decode(checkpoints, words, frequency_table), tokens)
    streams = np.split(words, np.cumsum(checkpoints["n_words"])[:-1])
    decoded_blocks = [
        rans.decode(checkpoints[i : i + 1], stream, frequency_table)
        for i, stream in enumerate(streams)
    ]
    assert np.array_equal(np.concatenate(decoded_blocks), tokens)


def test_compressed_size_is_within_one_percent_of_entropy():
    tokens = (np.random.default_rng(0).zipf(1.3, 1_000_000) % 50_000).astype(np.uint32)
    counts = np.unique(tokens, return_counts=True)[1]
    _, words = rans.encode(tokens, rans.FrequencyTable.of(tokens))
    assert 32 * len(words) < 1.01 * np.sum(counts * np.log2(len(tokens) / counts))


def test_handles_edge_case_rows_random_access_and_corruption(
    spark, tokenizer_path, tmp_path
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, " ".join(generate_words(1, 100_000))),
    ]
    rows += [(2**40 + i, " ".join(generate_words(i, i))) for i in range(200)]
    output_dir = tmp_path / "odd name 100%"
    encoded_docs = _encode_texts(
        Tokenizer.from_file(tokenizer_path), [row[1] for row in rows]
    )
    token_files = TokenFiles.write(
        documents(spark, rows[::-1]),
        str(output_dir),
        tokenizer_path,
        0,
        n_files=3,
        frame_bytes=9000,
    )
    first_file, *other_files = sorted(output_dir.glob("*.rans"))
    # Simulate a partial file left by a failed task.
    (output_dir / "part-00000000-lost.rans").write_bytes(b"RANS")
    assert len(other_files) == 2 and token_files.manifest.count() > 9
    assert_same_rows(
        token_files.documents(),
        _build_expected_rows([row[0] for row in rows], encoded_docs),
    )

    all_tokens = np.concatenate(encoded_docs).astype("<u4")
    for start, stop in [(70_000, 70_001), (100_000, len(all_tokens) + 9), (5, 5)]:
        chunks = sorted(token_files.between(start, stop).collect())
        assert (
            b"".join(token_bytes for _, token_bytes in chunks)
            == all_tokens[start:stop].tobytes()
        )

    # Simulate corruption by flipping one bit, first in a frame's directory and then in a block.
    original_bytes = first_file.read_bytes()
    for offset in (30, len(original_bytes) // 2):
        first_file.write_bytes(
            original_bytes[:offset]
            + bytes([original_bytes[offset] ^ 1])
            + original_bytes[offset + 1 :]
        )
        with pytest.raises(Exception, match="checksum"):
            token_files.documents().collect()


def test_handles_empty_input_and_rejects_existing_output(
    spark, tokenizer_path, tmp_path
):
    assert (
        TokenFiles.write(documents(spark, []), str(tmp_path), tokenizer_path, 0)
        .documents()
        .isEmpty()
    )
    with pytest.raises(Exception, match="already"):
        TokenFiles.write(documents(spark, ["text"]), str(tmp_path), tokenizer_path, 0)
