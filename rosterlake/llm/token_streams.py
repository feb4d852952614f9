"""A common interface for byte-level BPE and SentencePiece: encode space-prefixed texts and map ids to bytes."""

import json
import os
import re
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rosterlake.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concatenate_segments,
    flatten_bytes,
)
from rosterlake.llm.bpe import TOKEN_ID_DTYPE, Vocabulary

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class Encoder(Protocol):
    """Tokenizer interface. ``spellings`` maps each token id to its bytes."""

    spellings: pa.Array

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as packed token ids. Every text must start with a space."""


def _path(name: str, folder: str | None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def load_byte_level(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Encoder:
    """Load a ``tokenizers`` file from ``folder`` (default ``$TOKENIZER_DIR``), treating special tokens as plain text."""
    return Vocabulary(
        json.loads(_path(name, folder).read_text(encoding="utf-8"))
        | {"added_tokens": []}
    )


def load_sentencepiece(
    name: str = "piece_bpe_32k.model", folder: str | None = None
) -> Encoder:
    """Load a SentencePiece model from ``folder`` (default ``$TOKENIZER_DIR``). Executors don't need the file."""
    return SentencePieceTokenizer(
        SentencePieceProcessor(model_proto=_path(name, folder).read_bytes())
    )


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece model that adds its own leading space and has no pieces spanning words.

    These constraints allow splitting a text before each run of spaces and encoding each distinct chunk only once.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        pieces = [
            model.id_to_piece(token_id) for token_id in range(model.get_piece_size())
        ]
        if any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError(
                "not a supported SentencePiece model: it has pieces that span words"
            )
        self._model = model
        self._lone_space = [model.piece_to_id(_SPACE_MARKER)]
        self.spellings = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as packed token ids. Every text must start with a space."""
        data, offsets = flatten_bytes(texts)
        is_space = data == ord(" ")
        is_boundary = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])[
            : len(data) + 1
        ]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        unprefixed_chunks = pc.utf8_slice_codeunits(
            chunks.dictionary.cast(pa.string()), 1
        ).to_pylist()
        encoded = [
            ids or self._lone_space
            for ids in self._model.encode(unprefixed_chunks, num_threads=1)
        ]
        packed = to_binary_array(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE),
            lengths_to_offsets(list(map(len, encoded))),
        )
        return concatenate_segments(
            packed.take(chunks.indices), np.searchsorted(chunk_offsets, offsets)
        )
