"""Byte-level byte-pair encoding (BPE) with the ``tokenizers`` library, and lossless decoding.

A byte-level vocabulary maps each byte to one printable character, so any text can be encoded, and a token may
begin or end inside a character. Text is first pre-tokenized into *pieces* by a regex; merges never cross pieces.
"""

from __future__ import annotations

from base64 import b64decode
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from lendtally.llm import arrays
from lendtally.llm.columns import quoted_col, with_arrow_columns
from lendtally.llm.splitting import (
    SPLIT_PATTERN,
    Splitter,
    is_continuation_byte,
    make_splitter,
)

# Byte-to-character mapping: visible Latin-1 characters map to themselves, other bytes to code points from U+0100.
_VISIBLE = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
_INVISIBLE = [byte for byte in range(256) if byte not in _VISIBLE]
CHARACTER_OF_BYTE = {byte: byte for byte in _VISIBLE} | {
    byte: 0x100 + n for n, byte in enumerate(_INVISIBLE)
}
BYTE_OF_CHARACTER = {character: byte for byte, character in CHARACTER_OF_BYTE.items()}

REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
# Each task caches piece encodings, and clears the cache once its distinct pieces exceed this many bytes.
REMEMBERED_BYTES = 2**23
PORTION_BYTES = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A piece-level tokenizer without special tokens, and the pre-tokenizer that splits texts into pieces."""

    tokenizer: Tokenizer
    split: Splitter

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` rank file or a byte-level ``.json`` tokenizer. Executors don't need the file."""
        tokenizer = Tokenizer(
            _load_bpe_from_json(path)
            if Path(path).suffix == ".json"
            else _load_bpe_from_ranks(path)
        )
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return cls(tokenizer, make_splitter(pattern))

    def token_bytes(self) -> pa.Array:
        """Return each token's raw bytes, indexed by id. Unused ids, and one past the last, map to U+FFFD."""
        id_to_token = {
            token_id: token for token, token_id in self.tokenizer.get_vocab().items()
        }
        id_to_bytes = [REPLACEMENT] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            id_to_bytes[token_id] = token.translate(BYTE_OF_CHARACTER).encode("latin-1")
        return pa.array(id_to_bytes, pa.binary())


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    offsets: bool = True,
    decode: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``packed_ids``, the same ids as little-endian 32-bit integers (the token file format).

    With ``offsets``, token i covers the zero-based character range from ``token_starts[i]`` up to ``token_ends[i]``;
    a character split across tokens is covered by each of them. With ``decode``, the same pass also adds
    ``decoded_bytes``, as ``decode_tokens`` would, for round-trip validation.

    Null and empty texts have no tokens. Special token strings are treated as ordinary text, and invalid UTF-8 is
    replaced with U+FFFD. Texts are never truncated. Rows are encoded independently, so duplicate rows get
    identical results and empty input gives empty output.
    """
    token_bytes = vocabulary.token_bytes()
    encoder = _Encoder(vocabulary, np.diff(arrays.arrow_offsets(token_bytes)))

    def encode_chunk(texts: pa.Array) -> dict:
        encoded = encoder.encode(texts, offsets)
        return (
            encoded | _decode(token_bytes, encoded["token_ids"]) if decode else encoded
        )

    text = coalesce(make_valid_utf8(quoted_col(text_column).cast("string")), lit(""))
    schema = "token_ids array<int>, packed_ids binary"
    schema += ", token_starts array<int>, token_ends array<int>" if offsets else ""
    schema += ", decoded_bytes binary" if decode else ""
    return with_arrow_columns(docs, [text], encode_chunk, schema, PORTION_BYTES)


def decode_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_bytes``, the exact bytes of the tokens, and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored. A truncated
    character, e.g. at a training window boundary, becomes U+FFFD in the text but is preserved in the bytes, which
    can be concatenated with the next window's. A null list is treated as empty; null or unknown ids decode to U+FFFD.
    """
    ids = coalesce(quoted_col(ids_column), array().cast("array<int>"))
    decoded = with_arrow_columns(
        docs, [ids], partial(_decode, vocabulary.token_bytes()), "decoded_bytes binary"
    )
    return decoded.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _load_bpe_from_ranks(path: str | Path) -> BPE:
    """Build a BPE model from a rank file. Pairs merge by their result's rank, so every valid token split is a merge."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {
        b64decode(token).decode("latin-1").translate(CHARACTER_OF_BYTE): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    if not all(chr(character) in ranks for character in BYTE_OF_CHARACTER):
        raise ValueError(f"{path} lacks a token for some byte")
    return BPE(ranks, merges, ignore_merges=True)


def _load_bpe_from_json(path: str | Path) -> BPE:
    tokenizer = Tokenizer.from_file(str(path))
    if not (
        isinstance(tokenizer.model, BPE)
        and isinstance(tokenizer.pre_tokenizer, ByteLevel)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer.model


class _Encoder:
    """Encodes batches of texts. Most pieces are common words, so each distinct piece is tokenized once and cached."""

    def __init__(self, vocabulary: Vocabulary, token_sizes: np.ndarray) -> None:
        self._vocabulary = vocabulary
        self._token_sizes = token_sizes
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array, offsets: bool) -> dict:
        ids = self._ids_of(self._vocabulary.split(texts))
        data, text_offsets = arrays.flatten_binary_array(texts)
        # Tokens cover every byte exactly once, so their cumulative sizes locate each text's first token.
        token_offsets = arrays.sizes_to_offsets(self._token_sizes[ids])
        if token_offsets[-1] != len(data):
            raise ValueError("the vocabulary must have a token for every byte")
        splits = np.searchsorted(token_offsets, text_offsets)
        encoded = {
            "token_ids": arrays.list_array(ids, splits),
            "packed_ids": arrays.binary_array(ids, 4 * splits),
        }

        if offsets:
            # Number of characters that start before each byte offset.
            char_counts = np.cumulative_sum(
                ~is_continuation_byte(data), dtype=np.int32, include_initial=True
            )
            text_starts = np.repeat(char_counts[text_offsets[:-1]], np.diff(splits))
            encoded["token_starts"] = arrays.list_array(
                char_counts[1:][token_offsets[:-1]] - 1 - text_starts, splits
            )
            encoded["token_ends"] = arrays.list_array(
                char_counts[token_offsets[1:]] - text_starts, splits
            )
        return encoded

    def _ids_of(self, pieces: pa.Array) -> np.ndarray:
        if self._known_bytes > REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        dict_encoded = pieces.dictionary_encode()
        cached = pa.array(
            list(map(self._known.get, _as_list(dict_encoded.dictionary))), pa.binary()
        )
        is_cache_miss = cached.is_null()
        packed = pc.replace_with_mask(
            cached,
            is_cache_miss,
            self._learn(dict_encoded.dictionary.filter(is_cache_miss)),
        )
        return arrays.flatten_binary_array(packed.take(dict_encoded.indices))[0].view(
            "<i4"
        )

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Tokenize the pieces, then cache and return the packed ids of each."""
        piece_list = _as_list(pieces)
        offsets = arrays.arrow_offsets(pieces)
        (encoding,) = self._vocabulary.tokenizer.encode_batch_fast(
            [piece_list], is_pretokenized=True
        )
        ids = np.array(encoding.ids, "<i4")
        packed = arrays.binary_array(
            ids,
            4
            * np.searchsorted(arrays.sizes_to_offsets(self._token_sizes[ids]), offsets),
        )
        self._known.update(zip(piece_list, _as_list(packed), strict=True))
        self._known_bytes += pieces.nbytes
        return packed


def _as_list(strings: pa.Array) -> list:
    """Like ``to_pylist``, but avoids creating an Arrow scalar per value, which dominates the cost for short strings."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def _decode(token_bytes: pa.Array, id_lists: pa.Array) -> dict:
    unk_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unk_id).to_numpy()
    data, token_offsets = arrays.flatten_binary_array(
        token_bytes.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
    )
    return {
        "decoded_bytes": arrays.binary_array(
            data, token_offsets[arrays.arrow_offsets(id_lists)]
        )
    }
