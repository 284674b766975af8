"""Byte-level BPE encoding and decoding of a corpus, using a ``tokenizers`` vocabulary file.

Token ids are stored *packed*: one binary value of little-endian uint32s per text, the format training jobs read.
"""

import json
import unicodedata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from signalmill.functions.columns import ColumnLike, as_column
from signalmill.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    whole_text,
    with_kernel_columns,
)
from signalmill.llm.fragments import (
    TOKENISER_SLICE_BYTES,
    FragmentCache,
    split_into_fragments,
)
from signalmill.llm.merge_trees import MergeRules

ID_TYPE = np.dtype("<u4")

# The two standard pre-tokenizer patterns: one keeps whitespace, the other drops it.
_PATTERN_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PATTERN_WITHOUT_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that must accompany _PATTERN_WITHOUT_SPACES.
_EXPECTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def _build_byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Visible bytes map to themselves, the rest to U+0100 onwards."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + unprintable.index(byte)) if byte in unprintable else chr(byte)
        for byte in range(256)
    ]


def _get_pretokenizer_pattern(config: dict) -> str:
    """Return the pre-tokenizer regex for a tokenizer config, or raise ``ValueError`` if the config is unsupported."""
    model = config["model"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if model["type"] == "BPE" and not any(unsupported_options):
        match config["normalizer"], config["pre_tokenizer"]:
            case None, {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }:
                return _PATTERN_WITH_SPACES
            case {"normalizers": normalizers}, {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if (normalizers, pattern) == (
                _EXPECTED_NORMALIZERS,
                _PATTERN_WITHOUT_SPACES,
            ):
                return pattern
    raise ValueError(
        "expected a plain byte-level BPE vocabulary, or a lower-casing one with word ends"
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets that are word boundaries under both pre-tokenizer patterns.

    A boundary is an ASCII or Latin-1 letter followed by a space, newline, period or comma. A space or newline also
    ends a word after any other visible ASCII byte.
    """
    lower = data | 0x20
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    is_letter[1:] |= (data[:-1] == 0xC3) & (lower[1:] != 0xB7)
    is_visible = is_letter | ((data > 0x20) & (data < 0x7F))
    # Two-byte UTF-8 sequences beyond Latin-1 cover most other alphabets and are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    return (
        np.flatnonzero(
            (is_visible[:-1] & is_space[1:]) | (is_letter[:-1] & is_punct[1:])
        )
        + 1
    )


class BytePairCodec:
    """BPE encoder and decoder whose ids match ``tokenizers`` with ``add_special_tokens=False``.

    The vocabulary is read on the driver and serialized with the tasks, so executors do not need the file. Special
    tokens in a text are mapped to their ids, or encoded as ordinary text if ``match_special=False``.
    """

    def __init__(self, path: str | Path, match_special: bool = True):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        alphabet = _build_byte_alphabet()
        self._pattern = regex.compile(_get_pretokenizer_pattern(config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if any(regex.search(r"[\s.,]", token) for token in self.special_ids):
            raise ValueError(
                "special tokens must not hold white space, full stops or commas"
            )
        special_pattern = "|".join(
            map(regex.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        self._special = (
            regex.compile(f"({special_pattern})")
            if match_special and special_pattern
            else None
        )

        vocab = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        self._rules = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        )
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + word_suffix] for char in alphabet])
        self._cache = FragmentCache(pa.large_binary())

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_token = {
            token_id: token.replace(word_suffix, " ") if word_suffix else token
            for token, token_id in vocab.items()
        }
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token_id, token in id_to_token.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._meanings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        fragments, fragment_offsets = split_into_fragments(
            data, offsets, _find_word_boundaries(data)
        )
        packed, packed_offsets = flatten_bytes(
            self._cache.apply(self._encode_fragments, fragments)
        )
        return (
            packed.view(ID_TYPE),
            packed_offsets[fragment_offsets] // ID_TYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode concatenated token ids into texts.

        Unknown ids are skipped, end-of-word suffixes become spaces, and invalid UTF-8 is replaced with U+FFFD.
        """
        data, token_offsets = flatten_bytes(
            self._meanings.take(np.minimum(ids, len(self._meanings) - 1))
        )
        return [
            text.decode(errors="replace")
            for text in to_binary_array(data, token_offsets[offsets]).to_pylist()
        ]

    def _encode_fragments(self, fragments: list[str]) -> list[bytes]:
        has_special = self._special is not None and self._special.search(
            "\n".join(fragments)
        )
        fragment_words = list(
            map(self._words_and_special_ids if has_special else self._words, fragments)
        )
        words = list(chain.from_iterable(fragment_words))
        special_by_index = (
            {i: word for i, word in enumerate(words) if isinstance(word, int)}
            if has_special
            else {}
        )
        for i in special_by_index:
            words[i] = " "
        data, offsets = flatten_bytes(pa.array(words, pa.large_string()))
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        symbols[offsets[list(special_by_index)]] = list(special_by_index.values())
        tokens, token_offsets = self._rules.apply(symbols, offsets)
        packed = to_binary_array(
            tokens.astype(ID_TYPE),
            token_offsets[counts_to_offsets(list(map(len, fragment_words)))],
        )
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _words_and_special_ids(self, text: str) -> list[str | int]:
        parts = enumerate(self._special.split(text))
        return [
            word
            for i, part in parts
            for word in ([self.special_ids[part]] if i % 2 else self._words(part))
        ]

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return self._pattern.findall(
                text if self._normalizer is None else text.lower()
            )
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if not text.isprintable() and "Cn" in map(unicodedata.category, text):
            # Whether recently added code points are letters depends on the Unicode version, so defer to tokenizers.
            return [
                text[start:end]
                for _, (start, end) in self._splitter.pre_tokenize_str(text)
            ]
        return self._pattern.findall(text)


def encode_texts(
    documents: DataFrame, codec: BytePairCodec, text: ColumnLike = "text"
) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of each full text, replacing any existing column of that name.

    Rows are encoded independently, without a shuffle, so duplicate rows are preserved and other columns can have
    any type. Null or empty text produces no ids. Encoding a word of ``n`` bytes is ``O(n log n)``, even for very
    long words. Empty input returns an empty DataFrame.
    """

    def encode_batch(texts: pa.Array) -> dict:
        return {"ids": to_binary_array(*codec.encode(texts))}

    return with_kernel_columns(
        documents,
        encode_batch,
        "ids binary",
        whole_text(text),
        slice_bytes=TOKENISER_SLICE_BYTES,
    )


def decode_ids(
    df: DataFrame, codec: BytePairCodec, ids: ColumnLike = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's packed ids, replacing any existing column of that name.

    Null decodes to an empty string. Rows are processed independently, as in :func:`encode_texts`, and empty input
    returns an empty DataFrame.
    """

    def decode_batch(packed: pa.Array) -> dict:
        data, offsets = flatten_bytes(packed)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("packed ids must be whole 32-bit integers")
        return {
            "decoded": codec.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)
        }

    return with_kernel_columns(
        df, decode_batch, "decoded string", coalesce(as_column(ids), lit(b""))
    )


def count_packed_ids(ids: ColumnLike = "ids") -> Column:
    """Return the number of token ids in a packed binary column."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")
