import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kindred.llm.grammar import Grammar
from kindred.llm.token_shards import Shard, read_shards, write_shards
from kindred.llm.tokenizer import Encoder
from tests.llm.texts import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n.,'!=<|>é中Σİ",
    "\u0301",
    "\u0338",
    "\u00a0",
    "\x0b",
    "\x1c",
    "'ll",
    "'s",
    "<|endoftext|>",
    "word",
]


@cache
def both_encoders(name: str) -> tuple[Encoder, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    return Encoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


def assert_encodes_like_the_tokenizer(name: str, texts: list[str | None]) -> None:
    encoder, tokenizer = both_encoders(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    assert_encodes_like_the_tokenizer(name, texts)


def test_latin_character_preprocessing_matches_tokenizer():
    texts = [
        f"{letter} a{letter}b {letter}{letter}." for letter in map(chr, range(0x180))
    ]
    assert_encodes_like_the_tokenizer("word_bpe_49k.json", texts)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("kindred.llm.tokenizer.REMEMBERED_WORDS", 20)
    for seed in range(5):
        assert_encodes_like_the_tokenizer(
            "word_bpe_49k.json", [generate_text(seed, 100)]
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 300)),
        min_size=1,
    ),
    st.data(),
)
def test_grammar_decodes_any_range_to_original_ids(runs, data):
    ids = np.concatenate(
        [np.tile(pattern, repeats) for pattern, repeats in runs]
    ).astype(np.uint32)
    grammar = Grammar.compress(ids)
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert grammar.decode(0, len(grammar)).tolist() == ids.tolist()
    assert grammar.decode(start, end).tolist() == ids[start:end].tolist()


def test_nested_rules_compress_repeated_sequences():
    assert len(Grammar.compress(np.zeros(100_000, np.uint32)).sequence) < 30
    grammar = Grammar.compress(
        np.tile(np.random.default_rng(0).integers(0, 500, 300), 100)
    )
    assert len(grammar.sequence) < 20
    assert grammar.lengths.max() >= 300


def test_large_alphabet_uses_32_bit_symbols():
    ids = np.concatenate([np.arange(70_000), np.tile([69_999, 5, 123_456], 1500)])
    shard = Shard.from_buffer(
        Shard(np.array([-7]), np.array([0, len(ids)]), Grammar.compress(ids)).to_bytes()
    )
    assert shard.grammar.sequence.itemsize == 4
    assert len(shard.grammar.sequence) < 71_000
    assert shard.document(-7).tolist() == ids.tolist()


def test_shards_round_trip_all_documents_in_doc_id_order(
    spark, tmp_path, tokenizer_dir
):
    rows = [
        ((seed * 37) % 101 - 50, generate_text(seed, 200)) for seed in range(60)
    ] + make_edge_case_rows(2**62)
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    store_dir = str(tmp_path / "a store")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {
        i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for i, text in get_texts_by_id(rows).items()
    }

    manifest = write_shards(
        documents(spark, rows), store_dir, tokenizer_path, end_id=2, shard_tokens=2000
    ).collect()
    stored_rows = sorted(read_shards(spark, store_dir).collect())
    assert [(row.doc_id, row.ids) for row in stored_rows] == list(expected.items())
    assert [row.n_tokens for row in stored_rows] == [
        len(ids) for ids in expected.values()
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(map(len, expected.values())),
    ][:-1]
    assert [row.ids_crc32 for row in stored_rows] == [
        zlib.crc32(np.array(ids, "<u4")) for ids in expected.values()
    ]

    buffers = [
        path.read_bytes() for path in sorted(Path(store_dir, "shards").iterdir())
    ]
    shards = [Shard.from_buffer(buffer) for buffer in buffers]
    assert len(shards) == len(manifest) > 8
    assert [
        (i, shard.document(i).tolist()) for shard in shards for i in shard.doc_ids
    ] == list(expected.items())
    with pytest.raises(KeyError):
        shards[0].document(10**9)
    with pytest.raises(ValueError, match="buffer"):
        Shard.from_buffer(buffers[0][:-20])
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, rows), store_dir, tokenizer_path, end_id=2)


def test_empty_input_writes_empty_store(spark, tmp_path, tokenizer_dir):
    write_shards(
        documents(spark, []),
        str(tmp_path / "store"),
        str(tokenizer_dir / "byte_bpe_50k.json"),
        end_id=0,
    )
    assert read_shards(spark, str(tmp_path / "store")).collect() == []
