"""Finding license notices by an exact set-similarity join, in built-in functions only.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). A block of text
matches a template if it contains a given share of the template's different words. Words are ordered
from the rarest in the corpus to the commonest. A match then shares a word between the short
prefixes of both sides (prefix filter), has enough words at all (length filter), and has enough left
after the first shared one (positional filter). Only pairs that pass all three are compared.

A block ends at an empty line, or at a line that ends a sentence, so a wrapped notice stays whole.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.llm.corpus import stored, sanitize_text
from rimewatch.llm.license_templates import LICENSE_PHRASES, TEMPLATES, LicenseTemplate
from rimewatch.operators.rows import with_column_evaluated_once

CONTAINMENT_THRESHOLD = 0.9

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_SCHEMA = """array<struct<
    template: int, label: string, needed: int, wanted: array<int>, unless: array<int>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """One row of findings for each row of ``docs``. Words are compared with A to Z in lower case.

    Beside doc_id and ``n_words``, the exact phrases give ``n_base`` places, the ``first_word`` and
    ``last_word`` at which one starts, and ``base_labels``. The join gives ``matches``: every block
    and template at or above the threshold, with label and containment. ``labels`` holds the labels
    of both, sorted, and ``score`` is the best containment, which is 1 for a phrase.

    A text that is null, empty or without a notice has empty lists, null places and the score 0.
    Repeated rows and rows without an id are each reported. An empty table gives no row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if not all(map(words_of, [*phrases, *(template.text for template in templates)])):
        raise ValueError("every template and phrase needs a word")
    vocabulary = sorted(
        {word for each in templates for word in words_of(f"{each.text} {each.unless}")}
    )
    scanned = stored(_scan_texts(docs, vocabulary, phrases), "license-words")
    blocks = scanned.select("row_id", F.posexplode("blocks").alias("block", "words"))
    matches = _containment_join(
        blocks, templates, _sort_words_by_frequency(blocks, vocabulary), threshold
    )
    per_row = matches.groupBy("row_id").agg(
        F.sort_array(
            F.collect_list(F.struct("block", "template", "label", "containment"))
        ).alias("matches")
    )
    phrase_score = (F.size("places") > 0).cast("double")
    return (
        scanned.join(per_row, "row_id", "left")
        .withColumn("matches", F.coalesce("matches", F.array()))
        .select(
            "doc_id",
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            F.array_min("places.word").alias("first_word"),
            F.array_max("places.word").alias("last_word"),
            F.sort_array(F.array_distinct("places.label")).alias("base_labels"),
            F.sort_array(F.array_union("places.label", "matches.label")).alias(
                "labels"
            ),
            F.greatest(F.array_max("matches.containment"), phrase_score).alias("score"),
            "matches",
        )
    )


def words_of(text: str) -> list[str]:
    """The words of a template or phrase, split as the texts are."""
    return re.findall(_WORD, text.translate(_LOWER_CASE))


def _scan_texts(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """The one pass over the texts: phrases, and of each block the words that any template has."""
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    split = F.transform(
        F.split(lowered, _BLOCK_END),
        lambda block: F.regexp_extract_all(block, F.lit(_WORD), 0),
    )
    known_words = F.transform(
        "blocks",
        lambda block: F.array_distinct(
            F.filter(block, lambda word: word.isin(vocabulary))
        ),
    )
    no_places = F.array().cast("array<struct<word: long, label: string>>")
    places = (
        _find_phrase_positions(words_of(phrase), label)
        for phrase, label in phrases.items()
    )
    return (
        docs.select("doc_id", split.alias("blocks"))
        .withColumn("words", F.flatten("blocks"))
        .select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.concat(
                no_places, *(F.coalesce(each, no_places) for each in places)
            ).alias("places"),
            known_words.alias("blocks"),
        )
    )


def _find_phrase_positions(phrase: list[str], label: str) -> Column:
    """Where a phrase starts among ``words``; null, at little cost, if a word of it is absent."""
    words, wanted = F.col("words"), F.lit(phrase)
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda start: F.slice(words, start + 1, len(phrase)) == wanted,
    )
    labelled = F.transform(
        starts,
        lambda at: F.struct(at.cast("long").alias("word"), F.lit(label).alias("label")),
    )
    return F.when(
        F.forall(wanted, lambda word: F.array_contains(words, word)), labelled
    )


def _sort_words_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words by the number of blocks that hold them; one count each is collected."""
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[LicenseTemplate],
    order: list[str],
    threshold: float,
) -> DataFrame:
    """Each block and template whose ``containment`` reaches the threshold."""
    ranked = _ranked_templates(templates, order, threshold)
    fewest = min((template["needed"] for template in ranked), default=1)
    prefix_words = {
        order[rank]
        for each in ranked
        for rank in each["wanted"][: _prefix_length(each)]
    }
    index = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select(F.inline(F.from_json(F.lit(json.dumps(ranked)), _TEMPLATE_SCHEMA)))
        .withColumn(
            "rank",
            F.explode(F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1)),
        )
    )

    all_words = F.from_json(F.lit(json.dumps(order)), "array<string>")
    ranks = F.transform(
        "words", lambda word: (F.array_position(all_words, word) - 1).cast("int")
    )
    hopeful = blocks.where(
        (F.size("words") >= fewest)
        & F.exists("words", lambda word: word.isin(prefix_words))
    )
    size, needed = F.size("held"), F.col("needed")
    probes = with_column_evaluated_once(hopeful, "held", F.sort_array(ranks)).select(
        "row_id",
        "block",
        "held",
        F.posexplode(F.slice("held", 1, size - fewest + 1)).alias("position", "rank"),
    )

    is_long_enough = size >= needed
    has_enough_left = size - F.col("position") >= needed
    shared = F.array_intersect("held", "wanted")
    # A pair may meet at several words of its prefixes; it counts at the first that it shares.
    is_match = (F.get(shared, 0) == F.col("rank")) & (F.size(shared) >= needed)
    return (
        probes.join(F.broadcast(index), "rank")
        .where(is_long_enough & has_enough_left)
        .where(is_match & ~F.arrays_overlap("held", "unless"))
        .withColumn("containment", F.size(shared) / F.size("wanted"))
    )


def _ranked_templates(
    templates: Sequence[LicenseTemplate], order: list[str], threshold: float
) -> list[dict]:
    """Each template with its words as sorted ranks, and how many of them a block needs."""
    rank_of = {word: rank for rank, word in enumerate(order)}
    ranked = []
    for number, template in enumerate(templates):
        wanted = sorted({rank_of[word] for word in words_of(template.text)})
        ranked.append(
            {
                "template": number,
                "label": template.label,
                "needed": math.ceil(Fraction(str(threshold)) * len(wanted)),
                "wanted": wanted,
                "unless": [rank_of[word] for word in words_of(template.unless)],
            }
        )
    return ranked


def _prefix_length(template: dict) -> int:
    """How many of a template's rarest words a match cannot all lack."""
    return len(template["wanted"]) - template["needed"] + 1
