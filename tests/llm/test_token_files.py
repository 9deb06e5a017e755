"""Tests for tokenization, Stream VByte encoding and token files."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerostrata.llm import stream_vbyte
from aerostrata.llm.frames import sizes_to_bounds
from aerostrata.llm.queries import TOKENIZER_NAME, token_output
from aerostrata.llm.token_files import read_token_files, write_token_files
from aerostrata.llm.tokenizing import TextEncoder, is_plain_byte_bpe
from aerostrata.session import session_settings
from tests.comparison import assert_rows
from tests.llm.texts import documents, random_text

_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0    　aéàÿяΩ×9.!'🛫",
    "  ",
    "'s",
    "<|endoftext|>",
]


def tokenizer_file(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_stream_vbyte_encodes_known_example():
    numbers = np.array([1, 256, 65_536, 2**32 - 1, 7])
    control, data = stream_vbyte.encode(numbers, np.array([0, 5, 5]))
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0]), b""]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 7]), b""]


@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), min_size=1, max_size=5)
)
def test_stream_vbyte_round_trips_batch_and_single_sequence(sequences):
    counts = np.array([len(seq) for seq in sequences])
    flattened = sum(sequences, [])
    control, data = stream_vbyte.encode(
        np.array(flattened, np.uint32), sizes_to_bounds(counts)
    )
    assert stream_vbyte.decode(control, data, counts).tolist() == flattened
    assert (
        stream_vbyte.decode(control[-1:], data[-1:], counts[-1:]).tolist()
        == sequences[-1]
    )


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_text_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("aerostrata.llm.tokenizing._REMEMBERED_BYTES", 2_000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode_by_word = is_plain_byte_bpe(tokenizer.to_str())
    assert encode_by_word == (name == TOKENIZER_NAME)
    encoder = TextEncoder(tokenizer.to_str(), encode_by_word)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])]
        assert actual == [reference_token_ids(tokenizer, text) for text in texts]

    assert_matches_reference()


def test_token_files_match_reference_tokenizer(spark, corpus, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    offset = 0
    for row in sorted(corpus, key=lambda row: row["doc_id"]):
        ids = np.array([*reference_token_ids(tokenizer, row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    with session_settings(spark, _NO_COALESCE_CONF):
        assert_rows(token_output(spark, corpus_dir), expected)


def test_shards_store_frequency_ranks_in_document_order(spark, tmp_path):
    texts = [f"{random_text(seed, 20)}{' the' * 40}" for seed in range(50)]
    with session_settings(spark, _NO_COALESCE_CONF):
        write_token_files(
            documents(spark, texts), str(tmp_path), tokenizer_file(), end_id=50_256
        )
    rows = read_token_files(spark, str(tmp_path)).collect()
    counts = Counter(np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist())
    ids_by_rank = (
        pq.read_table(tmp_path / "ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert ids_by_rank == sorted(counts, key=lambda token: (-counts[token], token))

    files = sorted(Path(tmp_path, "shards").glob("*.parquet"))
    shards = pa.concat_tables(map(pq.read_table, files))
    assert len(files) > 1 and shards["doc_id"].to_pylist() == list(range(50))
    assert all(bytes(40) in data for data in shards["data"].to_pylist())
