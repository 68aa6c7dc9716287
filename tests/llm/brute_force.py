"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import string
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: Sequence[str], n: int = 5) -> list[tuple]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = [word.translate(ASCII_LOWERCASE_TABLE) for word in words(text)]
    return set(ngrams(tokens, width) or [tuple(tokens)]) if tokens else set()


def jaccard_groups(
    rows: Sequence[Sequence], threshold: float = 0.75, width: int = 5
) -> list[dict]:
    """Group (doc_id, text) rows into connected components by all-pairs Jaccard similarity."""
    cutoff = Fraction(str(threshold))
    ids = [row[0] for row in rows]
    sets = [set(map(hash, shingles(row[1], width))) for row in rows]
    parents = {doc_id: doc_id for doc_id in ids}
    degrees = Counter()

    def find_root(doc_id: int | None) -> int | None:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    valid_indices = [
        index for index in range(len(rows)) if ids[index] is not None and sets[index]
    ]
    for i, j in combinations(valid_indices, 2):
        min_size, max_size = sorted((len(sets[i]), len(sets[j])))
        if cutoff.denominator * min_size < cutoff.numerator * max_size:
            continue
        overlap = len(sets[i] & sets[j])
        if cutoff.denominator * overlap >= cutoff.numerator * (
            min_size + max_size - overlap
        ):
            degrees.update((i, j))
            min_root, max_root = sorted((find_root(ids[i]), find_root(ids[j])))
            parents[max_root] = min_root
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(sets[index]),
            "component_id": find_root(doc_id),
            "n_links": degrees[index],
        }
        for index, doc_id in enumerate(ids)
    ]


def compute_text_metrics(text: str) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngram_counts = Counter(ngrams(tokens))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams(tokens))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def find_known_secrets(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    key_pattern = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""({key_pattern})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    searches = (
        (
            "assign",
            re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE),
            2,
            8,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 16),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 32),
    )
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, matches, group, min_length in searches
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def weighted_jaccard(text_a: str, text_b: str) -> float:
    counts_a, counts_b = (Counter(words(text.lower())) for text in (text_a, text_b))
    return (counts_a & counts_b).total() / (counts_a | counts_b).total()


def compute_mix_targets(
    sizes: dict, weights: dict, volume: Fraction, max_epochs: Fraction
) -> dict[object, Fraction]:
    """Allocate volume by weight, cap each source at ``max_epochs`` and redistribute the excess."""
    targets, uncapped = dict.fromkeys(sizes, Fraction(0)), set(sizes)
    remaining = volume * sum(sizes.values())
    while remaining and (
        uncapped_weight := sum(weights[source] for source in uncapped)
    ):
        for source in uncapped:
            targets[source] += remaining * weights[source] / uncapped_weight
        capped = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        remaining = sum(
            targets[source] - max_epochs * sizes[source] for source in capped
        )
        targets.update({source: max_epochs * sizes[source] for source in capped})
        uncapped -= capped
    return targets
