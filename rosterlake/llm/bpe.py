"""Byte-pair encoding (BPE) and decoding using the vocabulary from a ``tokenizers`` JSON file.

Each task splits its texts into chunks at whitespace and deduplicates them, so each distinct word is
normalised, pre-tokenized and merged only once. Merges are applied by ``pair_index``. No shuffle is needed.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers. Training
code memory-maps this layout, and it is much cheaper for Spark to transfer than an array column.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterlake.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concatenate_segments,
    flatten_bytes,
    text_or_empty,
    with_arrow_columns,
)
from rosterlake.llm.pair_index import GAP, MergeRules

TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]
_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)}

_ASCII_WHITESPACE_MASK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_WHITESPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:])
    for c in range(0x80, 0x3001)
    if chr(c).isspace()
]

# The two supported tokenizer configurations. In both, no word spans the start of a whitespace run.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_PRESERVE_WHITESPACE_CONFIG = {"normalizer": None, "pre_tokenizer": _BYTE_LEVEL_CONFIG}
_LOWERCASE_WORDS_CONFIG = {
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
            {**_BYTE_LEVEL_CONFIG, "use_regex": False},
        ],
    },
}
# Fast path for Latin-1 letters followed by common punctuation: at most two words, needing at most lowercasing.
_LOWERCASE_WORD_PATTERN = (
    r"^[\t-\r ]*(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-&(-/:;?]*)$"
)
_SPACE_PREFIXED_WORD_PATTERN = (
    r"^(?P<letters> ?[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"
)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each whitespace run that starts with ASCII whitespace; return the chunks and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    is_space = _ASCII_WHITESPACE_MASK[data]
    run_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    ambiguous_starts = run_starts[data[run_starts - 1] >= 0x80]
    preceding_bytes = (
        data[ambiguous_starts - 2].astype(np.int32) << 8 | data[ambiguous_starts - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[run_starts] = True
    is_boundary[
        ambiguous_starts[np.isin(preceding_bytes, _UNICODE_WHITESPACE_SUFFIXES)]
    ] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


class Vocabulary:
    """A byte-level BPE tokenizer that either preserves whitespace or lowercases and marks word endings.

    Token ids and decoded texts match the ``tokenizers`` library with no special tokens added or skipped
    and no truncation or padding. A special token that appears literally in a text is encoded as its id.
    """

    def __init__(self, config: dict) -> None:
        model = config["model"]
        preprocessing = {key: config[key] for key in _PRESERVE_WHITESPACE_CONFIG}
        decoder_type = (config["decoder"] or {}).get("type")
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or preprocessing
            not in (_PRESERVE_WHITESPACE_CONFIG, _LOWERCASE_WORDS_CONFIG)
            or decoder_type not in (None, "ByteLevel")
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or not all(
                re.fullmatch(r"<\S+>", token["content"]) for token in added_tokens
            )
        ):
            raise ValueError("not a supported byte-level BPE tokenizer")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeRules(
            np.array(
                [[vocab[a], vocab[b], vocab[a + b]] for a, b in merge_pairs], np.int32
            )
        )
        self._inner_ids = np.array([vocab[char] for char in _BYTE_TO_UNICODE], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in _BYTE_TO_UNICODE], np.int32
        )
        self._is_lower_case = preprocessing == _LOWERCASE_WORDS_CONFIG

        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        to_bytes = _token_to_bytes if decoder_type else str.encode
        self.spellings = pa.array(
            [
                to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._separator = b"" if decoder_type else b" "

    @classmethod
    def load(
        cls, filename: str = "word_bpe_49k.json", directory: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from ``directory`` (default ``$TOKENIZER_DIR``). Executors don't need the file."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        chunks, offsets = _split_at_whitespace(texts)
        chunks = chunks.dictionary_encode()
        ids = self._encode_mostly_plain(chunks.dictionary.cast(pa.string()))
        return concatenate_segments(ids.take(chunks.indices), offsets)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text, skipping out-of-vocabulary ids."""
        data, offsets = flatten_bytes(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        ids = data.view(TOKEN_ID_DTYPE)
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        oov_indices = np.flatnonzero(ids >= len(self.spellings))
        tokens = self.spellings.take(np.delete(ids, oov_indices))
        token_lists = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(oov_indices, offsets), tokens
        )
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_mostly_plain(self, chunks: pa.Array) -> pa.Array:
        """Encode simple chunks with a vectorized regex fast path, falling back to ``_encode_any`` for the rest."""
        matches = pc.extract_regex(
            chunks,
            (
                _LOWERCASE_WORD_PATTERN
                if self._is_lower_case
                else _SPACE_PREFIXED_WORD_PATTERN
            ),
        )
        letters, punctuation = matches.flatten()
        ids = self._encode_words(
            pa.concat_arrays(
                [
                    pc.utf8_lower(letters) if self._is_lower_case else letters,
                    punctuation,
                ]
            )
        )
        fast_path_ids = pc.binary_join_element_wise(
            ids[: len(chunks)], ids[len(chunks) :], pa.scalar(b"", ids.type)
        )
        return pc.replace_with_mask(
            fast_path_ids,
            matches.is_null(),
            self._encode_any(chunks.filter(matches.is_null())),
        )

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        """Encode arbitrary chunks, splitting each into special tokens and words with the tokenizer's own rules."""
        items: list[bytes | int] = []
        offsets = [0]
        for chunk in chunks.to_pylist():
            for part in self._special_pattern.split(chunk):
                if part in self._special_ids:
                    items.append(self._special_ids[part])
                else:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    items += (
                        _token_to_bytes(word)
                        for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                    )
            offsets.append(len(items))
        words = pa.array(
            [item if isinstance(item, bytes) else None for item in items], pa.binary()
        )
        special_ids = [
            (
                item.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
                if isinstance(item, int)
                else None
            )
            for item in items
        ]
        ids = pc.coalesce(
            self._encode_words(words), pa.array(special_ids, pa.large_binary())
        )
        return concatenate_segments(ids, np.array(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids, preserving nulls."""
        words = words.dictionary_encode()
        data, offsets = flatten_bytes(words.dictionary)
        symbols = self._inner_ids[data]
        last_byte_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_byte_indices] = self._final_ids[data[last_byte_indices]]
        symbols = np.insert(symbols, offsets, GAP)
        self._merges.apply(symbols)
        is_token = symbols != GAP
        token_offsets = lengths_to_offsets(is_token)[offsets + np.arange(len(offsets))]
        return to_binary_array(
            symbols[is_token].astype(TOKEN_ID_DTYPE), token_offsets
        ).take(words.indices)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of each full text.

    Null or empty text produces no ids. Rows are processed independently, so ``doc_id`` may be null or duplicated.
    An existing ``ids`` column is replaced. Empty input produces empty output.
    """
    return with_arrow_columns(
        docs, "ids binary", lambda texts: [vocabulary.encode(texts)], text_or_empty()
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's packed ``ids`` into a ``decoded`` column. Null ``ids`` decode to an empty string."""
    return with_arrow_columns(
        encoded_df, "decoded string", lambda ids: [vocabulary.decode(ids)], F.col("ids")
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode_documents`` and ``decode_documents`` in a single pass, showing each text as a model sees it."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    return with_arrow_columns(
        docs, "ids binary, decoded string", round_trip, text_or_empty()
    )
