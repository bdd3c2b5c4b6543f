import json
import tracemalloc
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from realyield.llm.tokenization import Encoder, get_tokenizer_path

TOKENIZER_NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x00",
    ],
    *[
        "a",
        "the",
        "The",
        "ÉTÉ",
        "ß",
        "İ",
        "ΟΔΟΣ",
        "да",
        "e\u0301",
        "\u0301",
        "日本",
        "😀",
        "ª",
        "ʼ",
        "7",
        "42",
    ],
    *[".", ",", "...", "'s", "'", "!", "<", "|", "<|endoftext|>", "<|startoftext|>"],
]


@cache
def both(name, prefix_space=False):
    config = json.loads(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(config), memory_bytes=20_000), Tokenizer.from_str(
        json.dumps(config)
    )


def assert_same_ids(encoder, tokenizer, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()), 7)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, lengths.cumsum())[:-1]
    ] == expected


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=6,
    )
)
@example(texts=["\n\n", "0"])
@example(texts=["One.\n\n", None, "", "Two.  ", "Three"])
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_same_ids(*both(name), texts)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_fast_path_characters_match_full_text_encoding(name):
    assert_same_ids(
        *both(name),
        [f"{char}x {char} {char * 2} x{char}." for char in map(chr, range(0x520))],
    )


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_sample_documents_match_reference_across_cache_evictions(datasets, name):
    texts = pq.read_table(f"{datasets('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    for start in range(0, len(texts), 4):
        assert_same_ids(*both(name), texts[start : start + 4])


def test_caching_new_word_does_not_copy_existing_entries():
    encoder = Encoder(
        Path(get_tokenizer_path(TOKENIZER_NAMES[0])).read_text(encoding="utf-8")
    )
    cached_text = " ".join(map(str, range(10**9, 10**9 + 50_000)))
    encoder.encode(pa.array([cached_text]), 7)
    encoder.encode(pa.array(["first"]), 7)
    pool = pa.default_memory_pool()
    arrow_bytes_before = pool.total_bytes_allocated()
    tracemalloc.start()
    try:
        encoder.encode(pa.array(["second"]), 7)
        _, peak_non_arrow_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        pool.total_bytes_allocated() - arrow_bytes_before + peak_non_arrow_bytes
        < len(cached_text) / 10
    )


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    assert_same_ids(
        *both(TOKENIZER_NAMES[0], prefix_space=True),
        ["one, two.\nThree", "one", None, "one, two.\nThree"],
    )
