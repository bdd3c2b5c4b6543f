"""Text encoding with a ``tokenizers`` file and a per-worker cache of encoded words.

Supported tokenizers never merge across the whitespace before a word, so a text's token ids are the concatenation
of its words' ids. Most words are repeats, and a cache lookup is many times cheaper than encoding them again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from realyield.llm.arrays import from_bytes, lengths_to_offsets, ranges, to_bytes
from realyield.llm.word_hashes import hash_slices

BLOCK_BYTES = 2 << 20
CACHE_BYTES = 64 << 20
_CACHE_SLOTS = 1 << 23
_WORDS_PER_STEP = 500
_TOKEN_ID_DTYPE = np.dtype(np.int32)

_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Latin, Greek and Cyrillic letters lie below this code point, and none of them combines with another letter.
_ALPHABETS_END = 0x500


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _get_stage_steps(stage: dict | None) -> list[dict]:
    return (
        []
        if stage is None
        else stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    )


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer config is known to encode each word independently of its context."""

    def preserves_word_boundaries(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return collapses_whitespace or step["type"] in ("NFC", "NFD", "Lowercase")

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def splits_words(step: dict) -> bool:
        uses_word_pattern = (
            step.get("pattern") == _WORD_PATTERN
            and step["invert"]
            and step["behavior"] == "Removed"
        )
        return uses_word_pattern or is_byte_level(step) and step.get("use_regex", True)

    def is_context_independent(token: dict) -> bool:
        has_match_options = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return not (
            has_match_options
            or token["content"].isalpha()
            or set(token["content"]) & set(" \n.,")
        )

    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"])
    return (
        all(map(preserves_word_boundaries, _get_stage_steps(config["normalizer"])))
        and any(map(splits_words, pre_tokenizers))
        and all(splits_words(step) or is_byte_level(step) for step in pre_tokenizers)
        and all(map(is_context_independent, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


class _ByteStrings:
    """An append-only list of byte strings with the empty string at index 0. Unlike an Arrow array, it grows in place."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = to_bytes(values)
        self._offsets.frombytes((len(self._data) + offsets[1:]).tobytes())
        self._data.extend(data)

    def take(self, indices: np.ndarray) -> pa.Array:
        return from_bytes(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._offsets, np.int64)
        ).take(indices)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    Caches up to `memory_bytes` of words and ids. Unrecognised tokenizer configs fall back to encoding whole texts.
    """

    def __init__(self, definition: str, memory_bytes: int = CACHE_BYTES):
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._word_by_word = _encodes_words_independently(config)
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            _SPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = False
        self._spelled = self._spelling() if self._word_by_word else {}
        letters = "".join(filter(str.isalpha, map(chr, self._spelled)))
        self._plain_word = re.compile(f" ?[{letters}]+") if letters else None
        self._memory_bytes = memory_bytes
        self._forget()

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word boundary offsets: at the whitespace before a word, and at a period or comma after a letter.

        Trailing whitespace in a text never starts a word, regardless of how the next text begins.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._word_by_word:
            spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
            is_boundary[spaces[self._starts_word[data[spaces + 1]]]] = True
            is_boundary[offsets - 1] = False
            before_punct = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_boundary[
                before_punct[
                    (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
                ]
                + 1
            ] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _pieces(self, text: str) -> list[str]:
        normalized = (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )
        return [
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _spelling(self) -> dict[int, str]:
        """Map a leading space, and each letter that never splits a word, to its normalized, pre-tokenized form."""
        probes = {
            code: self._pieces(f"a{chr(code)}a")
            for code in range(_ALPHABETS_END)
            if chr(code).isalpha()
        }
        letters = {
            code: pieces[0][1:-1] for code, pieces in probes.items() if len(pieces) == 1
        }
        return {**letters, ord(" "): self._pieces(" a")[0][:-1]}

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. A letters-only word is a single pre-token, so the much cheaper model call suffices."""
        tokenize, ids = self._tokenizer.model.tokenize, []
        for word in words.to_numpy(zero_copy_only=False):
            text = word.decode(errors="replace")
            if self._plain_word and self._plain_word.fullmatch(text):
                ids.append(
                    [token.id for token in tokenize(text.translate(self._spelled))]
                )
            else:
                ids.append(self._tokenizer.encode(text, add_special_tokens=False).ids)
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return from_bytes(
            np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE),
            offsets * _TOKEN_ID_DTYPE.itemsize,
        )

    def _forget(self) -> None:
        """Reset the cache so that it holds only the empty word and every hash slot points to it."""
        self._words, self._ids = _ByteStrings(), _ByteStrings()
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the distinct `words` and the token count per word.

        Cache hits are verified by comparing bytes, so a hash collision is treated as a miss.
        """
        data, offsets = to_bytes(words)
        slots = hash_slices(data, offsets[:-1], np.diff(offsets)) % _CACHE_SLOTS
        indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        self._slots[slots[is_miss]] = indices[is_miss] = len(self._words) + np.arange(
            len(new_words)
        )
        self._words.extend(new_words)
        for start in range(0, len(new_words), _WORDS_PER_STEP):
            self._ids.extend(
                self._encode_new(new_words[start : start + _WORDS_PER_STEP])
            )
        ids, id_offsets = to_bytes(self._ids.take(indices))
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget()
        return (
            ids.view(_TOKEN_ID_DTYPE),
            np.diff(id_offsets) // _TOKEN_ID_DTYPE.itemsize,
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` appended to each text, and the token count per text."""
        data, offsets = to_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = from_bytes(data, boundaries).dictionary_encode()
        (ids, counts), word_indices = (
            self._look_up(words.dictionary),
            words.indices.to_numpy(),
        )
        tokens_per_word = counts[word_indices]
        ids = ids[ranges(lengths_to_offsets(counts)[word_indices], tokens_per_word)]
        token_offsets = lengths_to_offsets(tokens_per_word)[
            np.searchsorted(boundaries, offsets)
        ]
        return np.insert(ids, token_offsets[1:], eos_id), np.diff(token_offsets) + 1


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents so that executors need no access to the file. See `worker_encoder`."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this worker's encoder for a broadcast tokenizer. Its word cache is reused across tasks."""
    return Encoder(definition)
