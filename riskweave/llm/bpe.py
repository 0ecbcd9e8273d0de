"""Byte-level byte-pair encoding (BPE) and decoding with the vocabulary of a ``tokenizer.json`` file."""

import json
import re
import sys
from array import array
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from riskweave.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    find_group_offsets,
    lengths_to_offsets,
)
from riskweave.llm.documents import apply_to_texts, with_struct_fields
from riskweave.operators.reshape import prevent_inlining

# Limits of the per-worker word cache: maximum number of entries, and maximum word length in characters.
CACHED_WORDS = 340_000
MAX_CACHED_WORD_LENGTH = 48

# Heap entries pack merge rank (high bits) and position (low bits) into an int, which compares faster than a tuple.
POSITION_BITS = 32

NO_SYMBOL = -1
MAX_BMP_CODE_POINT = 0xFFFF

# Options in tokenizer.json that affect tokenization but are not implemented by this encoder.
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE encoder and decoder.

    ``pieces`` maps token ids to bytes, ``byte_tokens`` maps byte values to token ids, and ``merges``
    holds the left, right and merged token ids of each merge, in rank order.
    """

    pieces: pa.Array
    byte_tokens: list[int]
    merges: np.ndarray
    added_tokens: dict[str, int]
    word_pattern: str
    basic_word_pattern: str

    @cached_property
    def _merge_tables(self) -> tuple[list[dict[int, int]], list[int]]:
        """Lookup tables: ``ranks[left][right]``, with a final empty entry for ``NO_SYMBOL``, and merged tokens by rank.

        They are much larger than ``merges``, so they are built lazily, only in processes that encode.
        """
        left_tokens, right_tokens, merged_tokens = self.merges.T.tolist()
        ranks = [{} for _ in range(len(self.pieces) + 1)]
        for rank, (left, right) in enumerate(
            zip(left_tokens, right_tokens, strict=True)
        ):
            ranks[left][right] = rank
        return ranks, merged_tokens

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to one word in O(n log n), lowest rank first, breaking ties from left to right.

        Symbols form a doubly linked list, and a min-heap holds the candidate merges. The heap uses lazy
        deletion: entries invalidated by an adjacent merge stay in it and are skipped when popped.
        """
        (ranks, merged_tokens), position_mask = (
            self._merge_tables,
            (1 << POSITION_BITS) - 1,
        )
        # The trailing sentinel also acts as the first symbol's predecessor, at index -1.
        symbols = [*map(self.byte_tokens.__getitem__, word), NO_SYMBOL]
        prev_index = [*range(-1, len(word))]
        next_index = [*range(1, len(word) + 1)]
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)] + [
            None
        ]
        heap = [
            rank << POSITION_BITS | left
            for left, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, left = entry >> POSITION_BITS, entry & position_mask
            if pair_ranks[left] != rank:
                continue
            predecessor, right = prev_index[left], next_index[left]
            successor = next_index[left] = next_index[right]
            token = symbols[left] = merged_tokens[rank]
            prev_index[successor], symbols[right], pair_ranks[right] = (
                left,
                NO_SYMBOL,
                None,
            )
            rank = pair_ranks[predecessor] = ranks[symbols[predecessor]].get(token)
            if rank is not None:
                heappush(heap, rank << POSITION_BITS | predecessor)
            rank = pair_ranks[left] = ranks[token].get(symbols[successor])
            if rank is not None:
                heappush(heap, rank << POSITION_BITS | left)
        return [symbol for symbol in symbols if symbol != NO_SYMBOL]

    def encode(
        self, texts: pa.Array, cache: dict[str, bytes] | None = None
    ) -> pa.Array:
        """Encode a batch of UTF-8 texts to token ids. Share a ``cache`` across calls to avoid re-encoding words."""
        cache = {} if cache is None else cache
        packed_ids = [
            self._packed_tokens(text.decode(errors="replace"), cache)
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets([len(tokens) // 4 for tokens in packed_ids])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode a batch of token id lists to texts by concatenating the bytes of their tokens."""
        flat_ids = token_ids.flatten().fill_null(NO_SYMBOL).to_numpy()
        pieces = self.pieces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.pieces)))
        ).fill_null(b"")
        data, offsets = flatten_binary_array(pieces)
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
        return pc.if_else(token_ids.is_valid(), decoded, None)

    def _packed_tokens(self, text: str, cache: dict[str, bytes]) -> bytes:
        # Character classes limited to the Basic Multilingual Plane (BMP) compile to much faster lookup tables.
        is_bmp_only = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        pretokenize = re.compile(
            self.basic_word_pattern if is_bmp_only else self.word_pattern
        ).findall
        matched_tokens = sorted(
            (token for token in self.added_tokens if token in text),
            key=len,
            reverse=True,
        )
        packed_ids = []
        for part in (
            re.split(f"({'|'.join(map(re.escape, matched_tokens))})", text)
            if matched_tokens
            else [text]
        ):
            if part in self.added_tokens:
                packed_ids.append(array("i", [self.added_tokens[part]]).tobytes())
            else:
                packed_ids += [
                    cache.get(word) or self._remembered(word, cache)
                    for word in pretokenize(part)
                ]
        return b"".join(packed_ids)

    def _remembered(self, word: str, cache: dict[str, bytes]) -> bytes:
        packed_ids = array("i", self.merge(word.encode())).tobytes()
        if len(cache) >= CACHED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be cached early.
            for _ in range(len(cache) // 2):
                cache.popitem()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            cache[word] = packed_ids
        return packed_ids


def load_codec(path: str | Path) -> BytePairCodec:
    """Load a byte-level BPE tokenizer from a local file, which executors do not need. Reject other tokenizer types."""
    description = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(description)
    vocab = description["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in description["model"]["merges"]
    )
    merges = (
        vocab[piece]
        for left, right in merge_pairs
        for piece in (left, right, left + right)
    )
    added_tokens = {
        token["content"]: token["id"] for token in description["added_tokens"]
    }
    pieces = {
        token: bytes(map(char_to_byte.get, piece))
        for piece, token in vocab.items()
        if piece not in added_tokens
    }
    pieces |= {token: content.encode() for content, token in added_tokens.items()}
    char_classes = [_code_points(kind) for kind in (r"\p{L}", r"\p{N}", r"\s")]
    return BytePairCodec(
        pieces=pa.array(
            [pieces.get(token, b"") for token in range(max(pieces) + 1)], pa.binary()
        ),
        byte_tokens=[
            vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ],
        merges=np.fromiter(merges, np.int32).reshape(-1, 3),
        added_tokens=added_tokens,
        word_pattern=_build_pretokenizer_pattern(*char_classes),
        basic_word_pattern=_build_pretokenizer_pattern(
            *[points[points <= MAX_BMP_CODE_POINT] for points in char_classes]
        ),
    )


def encode_texts(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, with no truncation, no prefix or suffix tokens, and no shuffle.

    Null or empty text produces no tokens. Special tokens that appear literally in the text are encoded
    as their ids. Duplicate rows are preserved and document ids are ignored. Empty input produces empty
    output. Input columns are preserved, except that an existing ``token_ids`` is overwritten.
    """
    cache = _broadcast_word_cache(documents)
    token_ids = apply_to_texts(
        lambda texts: codec.encode(texts, cache.value), "array<int>"
    )
    # Prevent Spark from inlining and re-running the encoder in every downstream Python UDF that reads the ids.
    return documents.withColumn("token_ids", prevent_inlining(token_ids))


def decode_tokens(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, which is null where the list is null.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return documents.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def encode_and_decode(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one UDF, using one Python worker per task instead of two."""
    cache = _broadcast_word_cache(documents)

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts, cache.value)
        return pa.StructArray.from_arrays(
            [token_ids, codec.decode(token_ids)], ["token_ids", "decoded"]
        )

    return with_struct_fields(
        documents,
        apply_to_texts(round_trip, "struct<token_ids: array<int>, decoded: string>"),
    )


def _broadcast_word_cache(documents: DataFrame) -> Broadcast:
    """Broadcast an empty word cache. Each worker reuses its own copy, so cached entries persist across tasks."""
    return documents.sparkSession.sparkContext.broadcast({})


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    pretokenizer = description.get("pre_tokenizer") or {}
    if (
        (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or description.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, UNSUPPORTED_MODEL_OPTIONS))
        or any(
            token.get(option)
            for token in description["added_tokens"]
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    remapped_bytes = [
        byte
        for byte in range(256)
        if not chr(byte).isprintable() or chr(byte).isspace()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _code_points(kind: str) -> np.ndarray:
    """Return the code points in the regex character class ``kind``.

    Uses the Unicode version of the tokenizers library, which differs from Python's.
    """
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    filter_chars = normalizers.Replace(Regex(f"[^{kind}]+"), "").normalize_str
    # The normalizer uses over 100 bytes per character, so process a few thousand characters at a time.
    matches = "".join(
        filter_chars(chunk.tobytes().decode("utf-32-le"))
        for chunk in np.array_split(code_points, 256)
    )
    return np.frombuffer(matches.encode("utf-32-le"), "<u4")


def _build_pretokenizer_pattern(
    letters: np.ndarray, digits: np.ndarray, spaces: np.ndarray
) -> str:
    """Build the standard byte-level pre-tokenizer regex, which splits text into words before merging."""

    def format_char_ranges(points: np.ndarray) -> str:
        offsets = find_group_offsets(points - np.arange(len(points)))
        return "".join(
            rf"\U{points[start]:08x}-\U{points[stop - 1]:08x}"
            for start, stop in pairwise(offsets)
        )

    letter, digit, space = map(format_char_ranges, (letters, digits, spaces))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )
