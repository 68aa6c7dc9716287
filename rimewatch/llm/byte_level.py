"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import string
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rimewatch.llm.arrays.chunks import lookup_byte_pair_flags
from rimewatch.llm.tasks import read_file

# UTF-8 lead bytes of whitespace characters: ASCII, U+0085 and U+00A0, and U+1680 to U+3000.
_ASCII_WHITESPACE = list(string.whitespace.encode())
_UNICODE_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_CUT_BEFORE, _CUT_BETWEEN = 1, 2


class ByteLevelVocabulary:
    """A BPE tokenizer with the standard byte-level pre-tokenizer and no other preprocessing.

    Other tokenizer types are rejected because the chunk boundary rules would not hold for them.
    """

    def __init__(self, content: bytes) -> None:
        self._content = content
        config = json.loads(content)
        _validate_tokenizer_type(config)
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self._cuts = _build_boundary_table(self.added_tokens)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying ``Tokenizer``, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def merge_ranks(self) -> dict[tuple[str, str], int]:
        """The BPE merge rank of each symbol pair; lower ranks merge first."""
        merges = json.loads(self._content)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return {tuple(pair): rank for rank, pair in enumerate(pairs)}

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token regardless of the wider context."""
        flags = lookup_byte_pair_flags(self._cuts, data)
        is_start = np.zeros(len(data), bool)
        is_start[:-1] = flags == _CUT_BEFORE
        is_start[1:] |= flags == _CUT_BETWEEN
        return is_start


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Validate the tokenizer type and broadcast the file contents to the executors."""
    content = read_file(spark, path)
    _validate_tokenizer_type(json.loads(content))
    return spark.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def byte_level_vocabulary(content: bytes) -> ByteLevelVocabulary:
    """Parse a vocabulary from tokenizer JSON, caching the result per process."""
    return ByteLevelVocabulary(content)


def _build_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of guaranteed pre-token boundaries before or between adjacent bytes."""
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    table = np.zeros((256, 256), np.uint8)
    table[ord(" "), ord("!") :] = _CUT_BEFORE
    table[ord(" "), _UNICODE_WHITESPACE_LEAD_BYTES] = 0
    table[np.ix_(alphanumeric, punctuation + _ASCII_WHITESPACE)] = _CUT_BETWEEN
    table[np.ix_(punctuation, _ASCII_WHITESPACE)] = _CUT_BETWEEN
    for token in added_tokens:
        for first, second in pairwise(f" {token}".encode()):
            table[first, second] = 0
    return table


def _validate_tokenizer_type(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level byte-pair tokenizers are supported")
