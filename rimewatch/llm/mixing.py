"""Mix sources to target weights using pivotal sampling (dependent rounding).

See Deville and Tillé, "Unequal probability sampling without replacement through a splitting method"
(1998). A source with a sampling rate of 1.4 includes every document once, and a second time with
probability 0.4. Independent Bernoulli trials would miss the target by many documents. Instead,
pairs of undecided documents randomly transfer mass (expected word count) until one is fully
included or excluded, preserving both inclusion probabilities and the total mass. Each node of a
reduction tree repeats this until one undecided document remains, then passes it to its parent.
Only the last document of each source is decided by a Bernoulli trial.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.llm.corpus import stored, unwrap_row, sanitize_text, word_count
from rimewatch.llm.tasks import configure_executors
from rimewatch.operators.joins import broadcast_if_small, join_groups
from rimewatch.operators.ordered import with_row_number
from rimewatch.operators.slicing import Ordering

# Average number of documents per leaf of the reduction tree, and children per internal node.
FAN_IN = 4096

_SAMPLING_HASH_BITS = 53
_REPEAT_BAND_BITS = 16
_DOCUMENT_KEY = ["source", "lot"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    The word budget is ``volume`` times the corpus word count, allocated by the ``weight`` of each
    ``source`` in ``weights``. Each source is capped at ``max_epochs`` times its word count, and the
    excess is redistributed to the others by weight. For each row, returns doc_id, source, ``lot``
    (a hash of id and text), ``size`` in words, ``source_size``, the source's ``target`` and
    ``copies``. Each source deviates from its target by less than one document, and sampling is
    deterministic for the same rows and seed.

    Null is treated as a regular source, and sources without a weight contribute nothing. Texts that
    are null or have no words get zero copies. Duplicate rows (same id, source and text) split their
    copies evenly, with any remainder assigned in input order. Empty input produces an empty plan.
    """
    doc_sizes = _compute_document_sizes(docs, seed)
    return _with_copies(
        doc_sizes, _sample_copy_counts(doc_sizes, weights, volume, max_epochs, fan_in)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the input rows unchanged, each replicated by its copy count from ``plan_mix``."""
    copy_counts = _sample_copy_counts(
        _compute_document_sizes(docs, seed), weights, volume, max_epochs, FAN_IN
    )
    selected = copy_counts.where(F.col("total") > 0).select(
        *_DOCUMENT_KEY, "repeats", "total"
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "source", _sampling_hash(seed).alias("lot")
    )
    sampled_docs = _with_copies(keyed_docs, broadcast_if_small(selected)).where(
        F.col("copies") > 0
    )
    return unwrap_row(
        sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(
        "source", F.isnull("source").cast("int").alias("is_null")
    ).distinct()
    by_name = Ordering([], ["is_null", "source"], band=lambda is_null: is_null)
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return with_row_number(stored(sources, "sources"), by_name, "position").select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count to materialized sources with ``source_size`` and ``weight``."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    is_capped, prev_capped_count = F.lit(False), -1
    while True:
        total_words, capped_words, uncapped_weight, capped_count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight:
            return sources.withColumn("target", F.when(is_capped, cap).otherwise(0.0))
        allocation = (
            weight * (volume * total_words - (capped_words or 0)) / uncapped_weight
        )
        if capped_count <= prev_capped_count:
            return sources.withColumn("target", F.least(allocation, cap))
        is_capped = allocation > cap
        prev_capped_count = capped_count


def pivotal_sample(
    mass: np.ndarray, limit: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Transfer mass within pairs until at most one item is strictly between zero and its limit.

    Preserves the total mass and each item's expected mass.
    """
    mass = mass.copy()
    while len(undecided := np.flatnonzero((mass > 0) & (mass < limit))) > 1:
        left, right = undecided[: len(undecided) // 2 * 2].reshape(-1, 2).T
        gain = np.minimum(limit[left] - mass[left], mass[right])
        loss = np.minimum(limit[right] - mass[right], mass[left])
        left_gains = rng.random(len(left)) * (gain + loss) < loss
        receiver = np.where(left_gains, left, right)
        donor = np.where(left_gains, right, left)
        pair_mass = mass[left] + mass[right]
        mass[receiver] = np.minimum(limit[receiver], pair_mass)
        mass[donor] = pair_mass - mass[receiver]
    return mass


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = word_count(sanitize_text())
    return stored(
        docs.select(
            "doc_id", "source", _sampling_hash(seed).alias("lot"), size.alias("size")
        ),
        "sizes",
    )


def _sample_copy_counts(
    doc_sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    fan_in: int,
) -> DataFrame:
    """Return the row count (``repeats``) and sampled copy count (``total``) per document key.

    Pivotal sampling over equal-sized rows always selects the integer part of their expected copy
    count and leaves the fractional part, so duplicate rows enter the tree as a single residual.
    """
    if volume < 0 or max_epochs < 0 or fan_in < 2:
        raise ValueError(
            "volume and max_epochs must not be negative, and fan_in at least 2"
        )
    configure_executors(doc_sizes.sparkSession)
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / fan_in).alias("leaves"),
    )
    source_weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weighted = join_groups(source_totals, source_weights, ["source"], "left")
    sources = stored(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0))), "weights"
    )
    targets = broadcast_if_small(with_targets(sources, volume, max_epochs))

    sampling_rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_epochs)),
    )
    expected_copies = sampling_rate * F.col("repeats")
    unique_docs = doc_sizes.groupBy(_DOCUMENT_KEY).agg(
        F.max("size").alias("words"), F.count("*").alias("repeats")
    )
    leaves = join_groups(unique_docs, targets, ["source"]).select(
        *_DOCUMENT_KEY,
        "source_size",
        "target",
        "words",
        "repeats",
        F.floor(expected_copies).alias("sure_copies"),
        ((expected_copies - F.floor(expected_copies)) * F.col("words")).alias("mass"),
        F.pmod("lot", "leaves").alias("node"),
    )
    rounded = _tree_reduce(leaves, sources.agg(F.max("leaves")).first()[0] or 1, fan_in)
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64("lot"), 64 - _SAMPLING_HASH_BITS
    ) / float(2**_SAMPLING_HASH_BITS)
    extra_copy = (uniform_draw < F.try_divide("mass", "words")).cast("long")
    total = F.coalesce(F.col("sure_copies") + extra_copy, F.lit(0))
    return rounded.select(
        *_DOCUMENT_KEY, "source_size", "target", "repeats", total.alias("total")
    )


def _with_copies(df: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Split each key's copy count across its rows, numbering them only if there is a remainder."""
    base_copies = F.expr("total div repeats")
    remainder = F.col("total") % F.col("repeats")
    result = join_groups(
        df, copy_counts.where(remainder == 0), _DOCUMENT_KEY
    ).withColumn("copies", base_copies)
    uneven_counts = copy_counts.where(remainder > 0)
    if not uneven_counts.isEmpty():
        row_id = F.monotonically_increasing_id()
        duplicates = join_groups(
            df.withColumn("serial", row_id), uneven_counts, _DOCUMENT_KEY
        )
        input_order = Ordering(
            _DOCUMENT_KEY, ["serial"], band=lambda n: F.shiftright(n, _REPEAT_BAND_BITS)
        )
        numbered = with_row_number(
            stored(duplicates, "repeated-rows"), input_order, "turn"
        )
        copies = base_copies + (F.col("turn") <= remainder).cast("long")
        result = result.union(
            numbered.withColumn("copies", copies).select(result.columns)
        )
    return result.drop("repeats", "total")


def _tree_reduce(leaves: DataFrame, num_nodes: int, fan_in: int) -> DataFrame:
    """Sample level by level until each source has one node and at most one undecided document."""
    level = stored(
        leaves.groupBy("source", "node").applyInArrow(
            _sample_node, leaves.schema.toNullable()
        ),
        "pivoted",
    )
    if num_nodes == 1:
        return level
    is_undecided = (F.col("mass") > 0) & (F.col("mass") < F.col("words"))
    residuals = level.where(is_undecided).withColumn(
        "node", F.floor(F.col("node") / fan_in)
    )
    return level.where(~is_undecided).union(
        _tree_reduce(residuals, math.ceil(num_nodes / fan_in), fan_in)
    )


def _sample_node(documents: pa.Table) -> pa.Table:
    """Sample one node, seeding from its document hashes so task retries are deterministic."""
    documents = documents.sort_by("lot")
    hashes, mass, word_counts = (
        documents[name].to_numpy() for name in ("lot", "mass", "words")
    )
    rng = np.random.default_rng([len(hashes), int(hashes.view(np.uint64).sum())])
    mass_index = documents.schema.get_field_index("mass")
    return documents.set_column(
        mass_index, "mass", pa.array(pivotal_sample(mass, word_counts, rng))
    )
