"""Encode texts as token ids with the `tokenizers` library, caching results to avoid re-encoding repeated words."""

import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadtally.llm.batches import lengths_to_offsets

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SPACES, _STOPS = b" \n", b",."
_WORDS_PER_CALL = 200


class Encoder:
    """Caching encoder that produces the same ids as tokenising whole texts, without adding special tokens.

    A plain byte-level tokenizer always splits at a space or newline followed by a visible character, and at a
    comma or period after a letter. Texts are split at these boundaries, and ids are cached for the first
    `max_cache_bytes` of distinct segments, which soon covers the common words. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, max_cache_bytes: int = 4 << 20):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_bytes = max_cache_bytes
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))
        config = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._begins_word = _build_word_start_mask(config)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids for each text. Texts must be valid UTF-8."""
        if not self._begins_word.any():
            return list(map(self._ids, texts))
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = self._may_cut(data)
        # Ignore a word start at a text's last byte, since the next byte belongs to another text.
        is_boundary[text_offsets - 1] = False
        is_boundary[_find_trailing_punctuation(data)] = is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        ids = self._look_up(segments)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(offsets, text_offsets[1:-1])],
        )

    def _may_cut(self, data: bytes) -> np.ndarray:
        """Return a mask over byte offsets, including the end offset, that marks each word's leading space."""
        codes = np.frombuffer(data, np.uint8)
        space_offsets = _places(codes[:-1], _SPACES)
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[space_offsets] = self._begins_word[codes[space_offsets + 1]]
        return is_boundary

    def _look_up(self, segments: pa.Array) -> pa.LargeListArray:
        """Return each segment's token ids. Dictionary encoding keeps first-seen order, so cache misses come last."""
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, segments]).dictionary_encode()
        distinct = dict_encoded.dictionary
        offsets = lengths_to_offsets(pc.binary_length(distinct).to_numpy())
        uncached = distinct.buffers()[2][offsets[n_cached] : offsets[-1]].to_pybytes()
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._ids_of_pieces(uncached, offsets[n_cached:] - offsets[n_cached]),
            ]
        )
        n_to_cache = np.searchsorted(offsets, self._remembered_bytes, "right") - 1
        self._known, self._known_ids = distinct[:n_to_cache], ids[:n_to_cache]
        return ids.take(dict_encoded.indices[n_cached:])

    def _ids_of_pieces(self, data: bytes, offsets: np.ndarray) -> pa.LargeListArray:
        """Encode concatenated segments, which is twice as fast as one at a time, and split the ids by byte offset."""
        can_merge = self._may_cut(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_merge[::_WORDS_PER_CALL] = False
        chunks = pairwise([*offsets[:-1][~can_merge].tolist(), len(data)])
        ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *(self._ids(data[start:stop]) for start, stop in chunks),
            ]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _places(codes: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or.reduce([codes == code for code in target_bytes])
    )


def _find_trailing_punctuation(data: bytes) -> np.ndarray:
    """Return the byte offsets of commas and periods that follow a lowercase ASCII letter."""
    codes = np.frombuffer(data, np.uint8)
    prev_offsets = _places(codes[1:], _STOPS)
    return (
        prev_offsets[
            (codes[prev_offsets] >= ord("a")) & (codes[prev_offsets] <= ord("z"))
        ]
        + 1
    )


def _build_word_start_mask(config: dict) -> np.ndarray:
    """Return a mask of the byte values that, when they follow a space, make it safe to split before that space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_word_start = np.zeros(256, bool)
    if (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            set(_SPACES + _STOPS).isdisjoint(token["content"].encode())
            for token in added_tokens
        )
    ):
        is_word_start[0x21:0x7F] = is_word_start[0xC2:] = True
        is_word_start[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in added_tokens),
            ]
        ] = False
    return is_word_start
