"""Tokenize text with a ``tokenizers`` definition, deduplicating words to avoid redundant encoding."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from marginmill.llm.texts import as_numpy, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_WHITESPACE_BYTES = b" \t\n\r"
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# One whitespace character and a short Latin, Greek or Cyrillic word. All regex engines classify these the same way.
_SIMPLE_WORD_PATTERN = r"^[ \t\n\r][\x21-\x7E\xA1-\x{4FF}]{1,64}\z"


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and pack each slice into a binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * ID_TYPE.itemsize),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a large string or binary array and the offsets of its values."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _is_plain_byte_bpe(tokenizer: Tokenizer, config: dict) -> bool:
    """Check that a token always starts at the last whitespace before a word and that IDs follow merge order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        config.get("normalizer")
        or model.get("type") != "BPE"
        or (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        != ("ByteLevel", True, False)
        or any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    ):
        return False
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    multi_byte = {token for token in model["vocab"] if len(token) > 1} - {
        t["content"] for t in config["added_tokens"]
    }
    return (
        merged_tokens == sorted(multi_byte, key=model["vocab"].get)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )


class _TiktokenBPE:
    """Plain byte-level BPE backed by ``tiktoken``, which applies the same merges about ten times faster."""

    def __init__(self, vocabulary: dict[str, int]):
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable_bytes)}
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        self._encoding = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)

    def encode_each(self, words: pa.Array) -> pa.Array:
        data, offsets = _get_data_and_offsets(words)
        ids = np.array(self._encoding.encode_ordinary(data.tobytes().decode()), ID_TYPE)
        return pack_token_ids(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


class Encoder:
    """Batch encoder whose IDs exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    For plain byte-level BPE, texts are split into words and each distinct word is encoded once. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._merges = None
        if _is_plain_byte_bpe(self._tokenizer, config):
            vocabulary = config["model"]["vocab"]
            self._merges = _TiktokenBPE(
                {
                    token: vocabulary[token]
                    for token in vocabulary.keys() - self._specials
                }
            )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in as_numpy(texts)
        ]
        return pack_token_ids(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, each with its leading whitespace character, and each text's offset into them."""
        data, text_offsets = _get_data_and_offsets(texts)
        unsafe_leads = [
            *_WHITESPACE_LEAD_BYTES,
            *(special_token.encode()[0] for special_token in self._specials),
        ]
        is_whitespace = np.isin(range(256), list(_WHITESPACE_BYTES))
        can_start_word = ~np.isin(range(256), unsafe_leads)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_whitespace[data[:-1]] & can_start_word[data[1:]]
        # Don't attach a text's trailing whitespace to the first word of the next text.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        is_simple = as_numpy(pc.match_substring_regex(distinct, _SIMPLE_WORD_PATTERN))
        for special_token in self._specials:
            is_simple &= ~as_numpy(pc.match_substring(distinct, special_token))
        chunks = self._merges.encode_each(
            distinct.filter(is_simple)
        ), self._encode_each(distinct.filter(~is_simple))
        positions = (
            np.where(
                is_simple, is_simple.cumsum(), is_simple.sum() + (~is_simple).cumsum()
            )
            - 1
        )
        return pa.concat_arrays(chunks).take(positions[as_numpy(dict_encoded.indices)])

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        if self._merges is None:
            packed_ids = self._encode_each(texts)
            text_offsets = np.arange(len(texts) + 1)
        else:
            words, text_offsets = self._cut(texts)
            packed_ids = self._encode_words(words)
        data, byte_offsets = _get_data_and_offsets(packed_ids)
        return data.view(ID_TYPE), byte_offsets[text_offsets] // ID_TYPE.itemsize


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return a cached encoder, built once per worker and reused across its tasks."""
    return Encoder(tokenizer_json)
