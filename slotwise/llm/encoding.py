"""Encode texts with a ``tokenizers`` definition, caching token ids per word when that gives identical results."""

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotwise.llm.arrays import lengths_to_offsets
from slotwise.llm.words import EncodedWords

# Pipeline of word-level BPE tokenizers that lowercase and drop whitespace. With exactly these steps, each word
# can be encoded independently, as can its letters and trailing punctuation, and the ids concatenated.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:;?]*$"
_LOWER_LATIN_PATTERN = "^[a-zß-öø-ÿ]+$"

# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}
_BYTE_TO_CODE_POINT = [_NON_PRINTABLE_BYTES.get(byte, byte) for byte in range(256)]

_MAX_CACHED_PARTS = 400_000


def get_token_id_dtype(tokenizer_json: str, eos_id: int) -> np.dtype:
    """Return the narrowest dtype that fits the tokenizer's ids, to reduce shuffle size.

    Reads the JSON directly because the memory used to build a tokenizer is never released by the process.
    """
    config = json.loads(tokenizer_json)
    vocab = config["model"]["vocab"]
    token_to_id = (
        vocab
        if isinstance(vocab, dict)
        else {piece: index for index, (piece, _) in enumerate(vocab)}
    )
    added_tokens = {
        token["content"] for token in config["added_tokens"]
    } - token_to_id.keys()
    max_id = max(eos_id, len(vocab) + len(added_tokens) - 1, *token_to_id.values())
    return np.dtype(np.uint16 if max_id < 2**16 else np.uint32)


class Encoder:
    """Encodes texts as packed ``dtype`` token ids, matching ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._type_code = dtype.char
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._forget()
        config = json.loads(tokenizer_json)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._is_word_level = all(
            config[name] == step for name, step in _WORD_LEVEL_STEPS.items()
        ) and all("<" in token and token.split() == [token] for token in added_tokens)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if not self._is_word_level:
            return pa.array(
                [self._encode_text(text) for text in texts.to_pylist()], pa.binary()
            )
        words = EncodedWords(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), "[!-?]+$", r" \0"
        )
        parts = EncodedWords(
            pc.if_else(
                pc.match_substring_regex(words.vocabulary, _LATIN_WORD_PATTERN),
                normalized,
                words.vocabulary,
            )
        )
        return _concat_word_bytes(
            _concat_word_bytes(self._encode_parts(parts.vocabulary), parts), words
        )

    def _forget(self) -> None:
        self._parts, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode_parts(self, parts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each part, encoding only cache misses.

        The large cache is probed against ``parts``, which is small and has no duplicates.
        """
        if len(self._parts) > _MAX_CACHED_PARTS:
            self._forget()
        parts, cache_indices = parts.cast(pa.string()), np.full(len(parts), -1)
        part_indices = pc.index_in(self._parts, parts)
        cache_indices[part_indices.drop_null().to_numpy()] = np.flatnonzero(
            part_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses], new_parts = len(self._parts) + np.arange(
            len(misses)
        ), parts.take(misses)
        latin_mask = (
            pc.match_substring_regex(new_parts, _LOWER_LATIN_PATTERN)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = [
            self._encode_letters(part) if is_lower_latin else self._encode_text(part)
            for part, is_lower_latin in zip(
                new_parts.to_numpy(zero_copy_only=False), latin_mask
            )
        ]
        self._parts = pa.concat_arrays([self._parts, new_parts])
        self._ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.binary())])
        return self._ids.take(cache_indices)

    def _encode_text(self, text: str) -> bytes:
        return array(
            self._type_code, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_letters(self, letters: str) -> bytes:
        """Apply BPE merges directly to lowercase Latin letters, which already form a normalised pre-token."""
        pre_token = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return array(
            self._type_code, [token.id for token in self._merge(pre_token)]
        ).tobytes()


def _concat_word_bytes(
    vocab_bytes: pa.BinaryArray, words: EncodedWords
) -> pa.BinaryArray:
    """Concatenate the encoded bytes of each text's words, in order."""
    word_bytes = vocab_bytes.take(words.codes)
    offsets = lengths_to_offsets(pc.binary_length(word_bytes).to_numpy())[
        words.offsets
    ].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(words.counts),
        [None, pa.py_buffer(offsets), word_bytes.buffers()[2]],
    )
