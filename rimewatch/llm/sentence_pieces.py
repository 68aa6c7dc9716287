"""Encode and decode text with a SentencePiece BPE model.

The encoder uses backtracking instead of replaying merges. Of all possible segmentations of a text,
BPE produces the only one in which every adjacent pair is compatible: running BPE on the pair's
characters yields the same two pieces. The encoder therefore takes the longest match at each
position, found with an Aho-Corasick automaton, tries shorter matches until one is compatible with
the previous piece, and backtracks when none remain. A bitset records the positions that failed, so
none is revisited and the running time stays linear.
"""

from collections.abc import Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rimewatch.llm.arrays.chunks import ChunkCache, lookup_byte_pair_flags
from rimewatch.llm.arrays.ragged import Ragged
from rimewatch.llm.corpus import sanitize_text
from rimewatch.llm.tasks import BatchFunction, read_file, with_batch_columns

_SPACE_MARKER = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_PAIR_CACHE_SIZE = 600_000
_PROBE_TEXT = " Unremarkable  ﬁnancial\ttokenizers disagree, 2024 × \U0001fae0 "


def with_piece_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the SentencePiece token IDs of each full text, without BOS or EOS tokens.

    Null or empty text yields an empty array. Rows are encoded independently with no shuffle, so
    duplicate rows and empty DataFrames need no special handling.
    """
    content = _broadcast_model(docs.sparkSession, model_path)

    def init_task() -> BatchFunction:
        encode = piece_model(content.value).new_encoder()
        return lambda texts: {"ids": encode(normalize_texts(texts)).to_lists()}

    return with_batch_columns(docs, sanitize_text(), "ids array<int>", init_task)


def with_decoded_text(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text that SentencePiece would decode from ``ids``.

    A null array decodes to an empty string. Null or out-of-vocabulary IDs raise an error.
    """
    content = _broadcast_model(encoded_df.sparkSession, model_path)

    def init_task() -> BatchFunction:
        decode = piece_decoder(content.value)
        return lambda ids: {"decoded": decode(Ragged.of_lists(ids))}

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))
    return with_batch_columns(encoded_df, ids, "decoded string", init_task)


def with_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` in a single pass, halving the number of Python workers needed."""
    content = _broadcast_model(docs.sparkSession, model_path)

    def init_task() -> BatchFunction:
        encode = piece_model(content.value).new_encoder()
        decode = piece_decoder(content.value)

        def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
            ids = encode(normalize_texts(texts))
            return {"ids": ids.to_lists(), "decoded": decode(ids)}

        return encode_and_decode

    return with_batch_columns(
        docs, sanitize_text(), "ids array<int>, decoded string", init_task
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Replace SentencePiece space markers with spaces and prepend a space to non-empty texts."""
    spaced = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
    return pc.if_else(
        pc.equal(spaced, ""), "", pc.binary_join_element_wise("", spaced, " ")
    )


class PieceModel:
    """A SentencePiece vocabulary indexed for backtracking BPE encoding."""

    def __init__(self, content: bytes) -> None:
        sp = SentencePieceProcessor(model_proto=content)
        ids = {piece: token_id for token_id, piece in _text_pieces(sp).items()}
        self._scores = {
            piece: sp.get_score(token_id) for piece, token_id in ids.items()
        }
        self._pieces = {token_id: piece for piece, token_id in ids.items()}
        self._byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        # Sentinel ID for out-of-vocabulary characters; it is compatible with every piece.
        self._unknown = len(sp)
        self._lengths = [
            len(self._pieces.get(token_id, "?")) for token_id in range(len(sp) + 1)
        ]
        self._shorter = [None] * len(self._lengths)
        # The automaton scans the reversed text, so it reports pieces by their start position.
        self._automaton = ahocorasick.Automaton()
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, _CONTINUATION_BYTES] = False
        for piece, token_id in ids.items():
            prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
            self._shorter[token_id] = next((ids[p] for p in prefixes if p in ids), None)
            self._automaton.add_word(piece[::-1], token_id)
            for first, second in pairwise(piece.encode()):
                self._cuts[first, second] = False
        self._automaton.make_automaton()
        self._verdicts: dict[int, bool] = {}

    def new_encoder(self) -> ChunkCache:
        """Create a per-task caching encoder that maps normalized texts to token IDs."""
        return ChunkCache(
            self._may_cut,
            lambda chunks: Ragged.of_rows(list(map(self.encode, chunks)), np.int32),
        )

    def encode(self, text: str) -> list[int]:
        """Encode a normalized text into token IDs."""
        lengths = self._lengths
        prefix_ids = self._shorter
        pair_cache = self._verdicts
        longest_matches = self._longest_pieces(text)
        remaining = len(text)
        failed_positions = bytearray(remaining // 8 + 1)
        stack = []
        prev_id = self._unknown
        token_id = longest_matches[remaining]
        while remaining:
            suffix_len = remaining - lengths[token_id]
            if not failed_positions[suffix_len >> 3] >> (suffix_len & 7) & 1:
                is_compatible = pair_cache.get(prev_id << 32 | token_id)
                if is_compatible or (
                    is_compatible is None and self._judge(prev_id, token_id)
                ):
                    stack.append(prev_id)
                    prev_id = token_id
                    token_id = longest_matches[suffix_len]
                    remaining = suffix_len
                    continue
            while prefix_ids[token_id] is None:
                failed_positions[remaining >> 3] |= 1 << (remaining & 7)
                token_id, prev_id = prev_id, stack.pop()
                remaining += lengths[token_id]
            token_id = prefix_ids[token_id]
        ids = [*stack, prev_id][1:]
        return self._with_bytes(ids, text) if self._unknown in ids else ids

    def _longest_pieces(self, text: str) -> list[int]:
        """Return the ID of the longest match at each position, indexed by characters remaining."""
        longest_matches = [self._unknown] * (len(text) + 1)
        last_end = -1
        # For matches with the same end position, the automaton reports the longest first.
        for end, token_id in self._automaton.iter(text[::-1]):
            if end != last_end:
                longest_matches[end + 1], last_end = token_id, end
        return longest_matches

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a byte mask of safe split points: character boundaries that no piece can span."""
        is_start = np.ones(len(data), bool)
        is_start[1:] = lookup_byte_pair_flags(self._cuts, data)
        return is_start

    def _judge(self, left: int, right: int) -> bool:
        """Check whether two adjacent pieces are compatible and cache the result."""
        pair = [
            self._pieces[token_id]
            for token_id in (left, right)
            if token_id != self._unknown
        ]
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        is_compatible = self._verdicts[left << 32 | right] = (
            self._merged("".join(pair)) == pair
        )
        return is_compatible

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, highest score first and leftmost first on ties."""
        get_score, symbols = self._scores.get, list(text)
        scores = [get_score(first + second, -inf) for first, second in pairwise(text)]
        while scores and (best_score := max(scores)) > -inf:
            pos = scores.index(best_score)
            merged = symbols[pos] = symbols[pos] + symbols.pop(pos + 1)
            del scores[pos]
            if pos:
                scores[pos - 1] = get_score(symbols[pos - 1] + merged, -inf)
            if pos < len(scores):
                scores[pos] = get_score(merged + symbols[pos + 1], -inf)
        return symbols

    def _with_bytes(self, ids: list[int], text: str) -> list[int]:
        """Apply byte fallback, encoding out-of-vocabulary characters as UTF-8 byte tokens."""
        output_ids, pos = [], 0
        for token_id in ids:
            if token_id == self._unknown:
                output_ids.extend(self._byte_ids[byte] for byte in text[pos].encode())
            else:
                output_ids.append(token_id)
            pos += self._lengths[token_id]
        return output_ids


class PieceDecoder:
    """Decodes rows of token IDs into text with a vectorized byte lookup."""

    def __init__(self, content: bytes) -> None:
        sp = SentencePieceProcessor(model_proto=content)
        token_ids = list(range(len(sp)))
        pieces = _text_pieces(sp)
        self._is_byte = sp.is_byte(token_ids)
        self._is_control = np.array(sp.is_control(token_ids))
        surfaces = [
            (
                bytes.fromhex(sp.id_to_piece(token_id)[3:5])
                if self._is_byte[token_id]
                else (pieces.get(token_id) or sp.decode([token_id])).encode()
            )
            for token_id in token_ids
        ]
        # The second half of the table is for a text's first piece, with the prefix space removed.
        initial_surfaces = [
            surface.removeprefix(b" ") if token_id in pieces else surface
            for token_id, surface in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def __call__(self, ids: Ragged) -> pa.Array:
        vocab_size = len(self._is_byte)
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < vocab_size
        ):
            raise ValueError(f"ids must lie between 0 and {vocab_size - 1}")
        is_control = self._is_control[ids.values]
        if is_control.any():
            return self._row_by_row(ids)
        indices = ids.values.copy()
        indices[ids.offsets[:-1][ids.sizes > 0]] += vocab_size
        surfaces = Ragged.of_bytes(self._surfaces.take(indices))
        try:
            return (
                Ragged(surfaces.values, surfaces.offsets[ids.offsets])
                .to_binary()
                .cast("string")
            )
        except pa.ArrowInvalid:
            return self._row_by_row(ids)

    def _row_by_row(self, ids: Ragged) -> pa.Array:
        return pa.array(
            [self._decode(ids[row].tolist()) for row in range(len(ids))], pa.string()
        )

    def _decode(self, ids: Sequence[int]) -> str:
        """Decode one row, handling control tokens and replacing invalid UTF-8 bytes with U+FFFD."""
        vocab_size = len(self._is_byte)
        start = next(
            (pos for pos, token in enumerate(ids) if not self._is_control[token]), None
        )
        indices = [token + vocab_size * (pos == start) for pos, token in enumerate(ids)]
        runs = groupby(indices, key=lambda index: self._is_byte[index % vocab_size])
        text = "".join(
            b"".join(self._surfaces.take(list(run)).to_pylist()).decode(
                errors="surrogateescape"
            )
            for _, run in runs
        )
        return text.translate(dict.fromkeys(range(0xDC80, 0xDD00), "�"))


@lru_cache(maxsize=1)
def piece_model(content: bytes) -> PieceModel:
    """Build a ``PieceModel`` from a serialized model, cached per process."""
    return PieceModel(content)


@lru_cache(maxsize=1)
def piece_decoder(content: bytes) -> PieceDecoder:
    """Build a ``PieceDecoder`` from a serialized model, cached per process."""
    return PieceDecoder(content)


def _text_pieces(sp: SentencePieceProcessor) -> dict[int, str]:
    """Map token IDs to regular text pieces, replacing space markers with spaces."""
    token_ids = list(range(len(sp)))
    type_flags = (
        sp.is_byte(token_ids),
        sp.is_control(token_ids),
        sp.is_unknown(token_ids),
    )
    return {
        token_id: piece.replace(_SPACE_MARKER, " ")
        for token_id, piece, *is_special in zip(
            token_ids, sp.id_to_piece(token_ids), *type_flags
        )
        if not any(is_special)
    }


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a model file after checking with a probe text that its type is supported."""
    content = read_file(spark, path)
    sp = SentencePieceProcessor(model_proto=content)
    preserves_text = sp.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
        " ", _SPACE_MARKER
    )
    if not preserves_text or piece_model(content).encode(
        f" {_PROBE_TEXT}"
    ) != sp.encode(_PROBE_TEXT):
        raise ValueError(
            "the model must merge, fall back to bytes and leave text unnormalised"
        )
    return spark.sparkContext.broadcast(content)
