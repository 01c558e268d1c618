"""Tokenise text with caching, so that encoding cost scales with the number of distinct words.

Text can be split into *segments* at boundaries the tokenizer never merges across, and their token ids concatenated.
Most segments in a corpus repeat, so each task encodes a segment once and caches the result.
"""

import json
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lurewatch.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from lurewatch.llm.texts import is_space

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 24 * 2**20
_SEGMENTS_PER_CALL = 256
# Byte-level BPE never merges a letter with following punctuation. Splitting there too gives fewer distinct segments.
_MARKS = ".,!"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file on the submitting machine, under ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SegmentCache:
    """Caches token ids by segment. On cache misses, calls ``encode``, which returns each segment's ids as bytes."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._segments = self._encodings = pa.array([], pa.large_binary())

    def ids(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their offsets for the texts ``data[offsets[i]:offsets[i + 1]]``.

        ``split_mask`` marks segment boundaries between adjacent bytes.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[offsets] = split_mask, True
        boundaries = np.flatnonzero(is_boundary)
        if self._segments.nbytes + self._encodings.nbytes > _MAX_CACHE_BYTES:
            self._forget()

        # Dictionary encoding preserves first-appearance order, so cached segments keep their indices.
        num_cached = len(self._segments)
        dict_encoded = pa.concat_arrays(
            [self._segments, binary_array(data, boundaries)]
        ).dictionary_encode()
        self._segments = dict_encoded.dictionary
        self._encodings = pa.concat_arrays(
            [self._encodings, self._encode(self._segments[num_cached:])]
        )

        ids, id_offsets = flatten_bytes(
            self._encodings.take(dict_encoded.indices[num_cached:])
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )


def _is_non_space_end(data: np.ndarray) -> np.ndarray:
    """Flag the last byte of each character known not to be whitespace: printable ASCII, and U+00C0 to U+07FF."""
    is_last_byte = (data > 0x20) & (data < 0x7F)
    is_last_byte[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_last_byte


def _splits_at_spaces(config: dict) -> bool:
    """Return whether this is plain byte-level BPE, where no token extends from non-whitespace into whitespace."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported = [pre_tokenizer.get("add_prefix_space"), config["normalizer"]]
    unsupported += [
        model.get(name)
        for name in (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
    ]
    for token in config["added_tokens"]:
        is_one_word = token["content"].isascii() and set(token["content"]).isdisjoint(
            string.whitespace + _MARKS
        )
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            not is_one_word,
        ]
    return is_byte_level and not any(unsupported)


class TextEncoder:
    """Encodes text to token ids using a ``tokenizers`` JSON config, without adding special tokens or truncating."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits = _splits_at_spaces(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def memory(self) -> SegmentCache:
        """Create a per-task cache. Tokenizer parallelism defaults to off because Spark already runs a task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return SegmentCache(self._encode_segments)

    def _encode(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _encode_joined(self, segments: pa.Array) -> pa.Array:
        """Encode the segments as one string, which halves the cost, then split the ids using token byte lengths."""
        data, offsets = flatten_bytes(segments)
        ids = self._encode(data.tobytes())
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            return self._encode_apart(segments)
        return binary_array(
            ids, np.searchsorted(token_offsets, offsets) * TOKEN_ID_DTYPE.itemsize
        )

    def _encode_apart(self, segments: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(segment).tobytes() for segment in segments.to_pylist()],
            pa.large_binary(),
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Encode segments. Those with leading but no trailing whitespace are safe to concatenate in any order."""
        data, offsets = flatten_bytes(segments)
        is_joinable = (
            self._splits
            & is_space(data[offsets[:-1]])
            & _is_non_space_end(data)[offsets[1:] - 1]
        )
        joinable = segments.filter(is_joinable)
        batches = (
            joinable.slice(start, _SEGMENTS_PER_CALL)
            for start in range(0, len(joinable), _SEGMENTS_PER_CALL)
        )
        parts = [
            self._encode_apart(segments.filter(~is_joinable)),
            *map(self._encode_joined, batches),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_joinable, stable=True), stable=True)
        )

    def ids(
        self, texts: pa.Array, cache: SegmentCache
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Null texts are treated as empty."""
        data, offsets = flatten_bytes(texts)
        is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
        is_punctuation = np.logical_or.reduce([data == ord(char) for char in _MARKS])
        split_mask = (_is_non_space_end(data)[:-1] & is_space(data[1:])) | (
            is_letter[:-1] & is_punctuation[1:]
        )
        return cache.ids(data, offsets, self._splits & split_mask)
