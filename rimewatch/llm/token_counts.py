"""Count BPE tokens without materializing token IDs.

Each word starts as a linked list with one symbol per byte. A heap yields the lowest-ranked adjacent
pair until no merges remain. Each merge removes one symbol, so the count is bytes minus merges. A
word of n bytes takes O(n log n) time, so even a megabyte of text without spaces is safe to process.
"""

import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from rimewatch.llm.arrays.chunks import ChunkCache
from rimewatch.llm.arrays.ragged import Ragged
from rimewatch.llm.byte_level import (
    ByteLevelVocabulary,
    broadcast_vocabulary,
    byte_level_vocabulary,
)
from rimewatch.llm.corpus import sanitize_text
from rimewatch.llm.tasks import with_batch_columns

# Represents a space in byte-level vocabularies; ASCII letters map to themselves.
_SPACE_SYMBOL = "Ġ"


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of each full text.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token.
    Null or empty text has 0 tokens. Rows are processed independently with no shuffle, so duplicate
    rows and empty DataFrames need no special handling.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    return with_batch_columns(
        docs,
        sanitize_text(),
        "n_tokens long",
        lambda: TokenCounter(byte_level_vocabulary(vocab_broadcast.value)),
    )


class TokenCounter:
    """A per-task token counter that caches counts by text chunk."""

    def __init__(self, vocabulary: ByteLevelVocabulary) -> None:
        self._ranks = vocabulary.merge_ranks
        longest_first = sorted(vocabulary.added_tokens, key=len, reverse=True)
        self._added_token = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._memo = ChunkCache(vocabulary.may_cut, self._count_chunks)

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        chunk_counts = self._memo(texts)
        return {"n_tokens": chunk_counts.sums(chunk_counts.values)}

    def _count_chunks(self, chunks: list[str]) -> Ragged:
        counts = np.fromiter(map(self._count_chunk, chunks), np.int32, len(chunks))
        return Ragged(counts, np.arange(len(chunks) + 1))

    def _count_chunk(self, chunk: str) -> int:
        is_ascii_word = chunk.isascii() and chunk.removeprefix(" ").isalpha()
        if is_ascii_word and not self._added_token.search(chunk):
            return merged_length(chunk.replace(" ", _SPACE_SYMBOL), self._ranks)
        segments = self._added_token.split(chunk)
        count = len(segments) - 1
        for segment in segments:
            for word, _ in self._split(segment):
                count += merged_length(word, self._ranks)
        return count


def merged_length(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the symbols left after applying BPE merges in rank order, leftmost first on ties."""
    get_rank, length = ranks.get, len(word)
    # The trailing empty sentinel never merges. It also precedes the first symbol, as index -1.
    symbols = [*word, ""]
    next_index = list(range(1, length + 1))
    prev_index = list(range(-1, length))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        n_merges += 1
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return length - n_merges
