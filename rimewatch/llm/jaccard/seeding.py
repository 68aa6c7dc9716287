"""Assign documents to the initial regions of the similarity join using prefix filtering.

Unrelated documents share no shingles, so nearly all of a corpus is at distance 1 from any sampled
pivot and falls in every window. The initial pivots are therefore derived from the shingles: a
shingle's pivot is the document with the smallest row hash that contains it.

Sort all shingles by ascending frequency. Two linked documents overlap in at least the threshold
fraction of each, so in both, at least that fraction lies at or after their first shared shingle.
The shingles that satisfy this condition form a document's prefix. Assigning each document to the
pivots of its prefix guarantees that every linked pair shares a region. Most documents have too many
unique shingles to be assigned to any region.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimewatch.llm.arrays.ragged import Ragged, group_equal_runs
from rimewatch.llm.arrays.words import shingle_sets
from rimewatch.llm.corpus import stored
from rimewatch.llm.jaccard.space import JoinSettings
from rimewatch.llm.tasks import batch_spans, release_arrow_memory
from rimewatch.operators.joins import join_groups

_SHINGLES_PER_BUCKET = 2**21
_MIN_BUCKETS = 64
# A shingle below this count in every batch adds at most two postings per batch, so it is not a hot key.
_BATCH_FREQUENCY_THRESHOLD = 3
_CORPUS_STATS_SCHEMA = """
    documents array<struct<doc_id: long, route: long, digest: binary, n_shingles: long>>,
    frequent array<struct<shingle: long, holders: long, pivot: long>>"""


@dataclass(frozen=True)
class CorpusStats:
    """The ``digest`` and size of each row's shingle set, and each batch's frequent shingles."""

    documents: DataFrame
    frequent: DataFrame


@dataclass(frozen=True)
class CommonShingles:
    """Sorted shingles too frequent to count in one task, with their frequency levels and pivots."""

    shingles: np.ndarray
    levels: np.ndarray
    pivots: np.ndarray


def compute_corpus_stats(texts: DataFrame, settings: JoinSettings) -> CorpusStats:
    """Compute shingle statistics in a first pass over doc_id, ``route`` (a row hash) and text."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_shingled_batches(batches, settings):
            digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
            documents = {
                "doc_id": batch["doc_id"],
                "route": batch["route"],
                "digest": pa.array(digests, pa.binary()),
                "n_shingles": sets.sizes,
            }
            frequent = _find_frequent_shingles(sets, batch["route"].to_numpy())
            yield pa.record_batch(
                {
                    "documents": _to_single_list_array(documents),
                    "frequent": _to_single_list_array(frequent),
                }
            )

    batch_stats = stored(
        texts.mapInArrow(compute_batch_stats, _CORPUS_STATS_SCHEMA), "shingle-census"
    )
    is_joinable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    documents = batch_stats.select(F.inline("documents"))
    return CorpusStats(
        documents.withColumn("digest", F.when(is_joinable, F.col("digest"))),
        batch_stats.select(F.inline("frequent")),
    )


def assign_initial_regions(
    texts: DataFrame,
    stats: CorpusStats,
    distinct_sets: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Return the distinct sets that may have a link, with their ``places`` and ``novelty``.

    Each entry in ``places`` holds a region and the set's ``marks`` for it: the earlier regions that
    already cover some of its pairs. ``novelty`` is the fraction of shingles found in no other row.
    """
    similarity = settings.similarity
    suffix_size = F.col("onward")
    set_size = F.col("n_shingles")
    suffix_window = Window.partitionBy("route").orderBy(
        F.desc("level"), F.desc("pivot")
    )
    shingle_counts = (
        _count_shared_shingles(texts, stats, settings)
        .repartition("route")
        .groupBy("route", "level", "pivot")
        .agg(F.sum("shingles").alias("shingles"))
        .withColumn("onward", F.sum("shingles").over(suffix_window))
        .withColumn("shared", F.sum("shingles").over(Window.partitionBy("route")))
    )
    memberships = (
        shingle_counts.join(distinct_sets, "route")
        .where(similarity.denominator * suffix_size >= similarity.numerator * set_size)
        .withColumn("novelty", 1 - F.col("shared") / set_size)
        .select("route", "doc_id", "digest", "copies", "novelty", "pivot")
        .distinct()
    )
    return _prune_memberships(stored(memberships, "memberships"), settings)


def _prune_memberships(memberships: DataFrame, settings: JoinSettings) -> DataFrame:
    """Sort each set's regions by descending size and drop regions that contribute no new pairs."""
    region_sizes = (
        memberships.groupBy("pivot")
        .agg(F.count("*").alias("members"), F.min("novelty").alias("least_novelty"))
        .where(
            (F.col("members") > 1) & (F.col("least_novelty") <= settings.fringe_novelty)
        )
    )
    size_window = Window.partitionBy("digest").orderBy(F.desc("members"), "pivot")
    preceding_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
    ordered = stored(
        join_groups(memberships, region_sizes, ["pivot"]).withColumns(
            {
                "first": F.first("pivot").over(size_window),
                "marks": F.collect_list("pivot").over(preceding_window),
            }
        ),
        "ordered-memberships",
    )
    is_redundant = (F.min("first") == F.max("first")) & (
        F.min("first") != F.col("pivot")
    )
    required_regions = (
        ordered.groupBy("pivot")
        .agg(is_redundant.alias("is_spare"))
        .where("NOT is_spare")
    )
    assignment = F.struct(F.col("pivot").cast("string").alias("region"), "marks")
    return (
        join_groups(ordered, required_regions, ["pivot"])
        .groupBy("route", "doc_id", "digest", "copies", "novelty")
        .agg(F.collect_list(assignment).alias("places"))
    )


def _count_shared_shingles(
    texts: DataFrame, stats: CorpusStats, settings: JoinSettings
) -> DataFrame:
    """Count the ``shingles`` each row shares with other rows, by frequency ``level`` and pivot.

    A posting holds 32 bits of a shingle hash and the row hash; the remaining bits select its bucket.
    Hash collisions overestimate frequency, which may add a region but never removes one. To avoid
    skew, postings of common shingles are salted by row hash into negative bucket ids.
    """
    total_postings = stats.documents.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(_MIN_BUCKETS, total_postings // _SHINGLES_PER_BUCKET)
    common_bc = texts.sparkSession.sparkContext.broadcast(
        _collect_common_shingles(stats.frequent, total_postings, settings)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_shingled_batches(batches, settings):
            row_hashes, row_indices = np.unique(
                batch["route"].to_numpy(), return_index=True
            )
            yield _build_postings(
                sets.take(row_indices), row_hashes, common_bc.value, num_buckets
            )

    def aggregate_bucket(postings: pa.Table) -> pa.Table:
        codes, row_hashes = (
            Ragged.of_bytes(postings[name].combine_chunks()).values.view(dtype)
            for name, dtype in (("codes", np.int32), ("routes", np.int64))
        )
        if postings["bucket"][0].as_py() < 0:
            return _count_postings(
                row_hashes, common_bc.value.levels[codes], common_bc.value.pivots[codes]
            )
        return _count_postings(*_find_shared_postings(codes, row_hashes))

    return (
        texts.where(F.col("doc_id").isNotNull())
        .mapInArrow(emit_postings, "bucket long, codes binary, routes binary")
        .groupBy("bucket")
        .applyInArrow(
            aggregate_bucket, "route long, level byte, pivot long, shingles long"
        )
    )


def _collect_common_shingles(
    frequent: DataFrame, total_postings: int, settings: JoinSettings
) -> CommonShingles:
    """Collect shingles with over 1/n of all postings, so fewer than n = ``common_shingles``."""
    common_table = (
        frequent.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("pivot").alias("pivot"))
        .where(F.col("holders") > total_postings // settings.common_shingles)
        .toArrow()
        .sort_by("shingle")
    )
    shingles, doc_frequencies, pivots = (
        column.to_numpy() for column in common_table.columns
    )
    return CommonShingles(shingles, _frequency_level(doc_frequencies), pivots)


def _iter_shingled_batches(
    batches: Iterator[pa.RecordBatch], settings: JoinSettings
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    for batch in batches:
        for span in batch_spans(batch["text"]):
            yield batch[span], shingle_sets(batch["text"][span], settings.shingle_words)
    release_arrow_memory()


def _find_frequent_shingles(
    sets: Ragged, row_hashes: np.ndarray
) -> dict[str, np.ndarray]:
    runs = group_equal_runs(np.sort(sets.values))
    is_frequent = runs.sizes >= _BATCH_FREQUENCY_THRESHOLD
    shingles = runs.values[runs.offsets[:-1][is_frequent]]
    posting_indices, shingle_indices = _lookup_hashes(sets.values, shingles)
    pivots = np.full(len(shingles), np.iinfo(np.int64).max)
    np.minimum.at(
        pivots, shingle_indices, np.repeat(row_hashes, sets.sizes)[posting_indices]
    )
    return {"shingle": shingles, "holders": runs.sizes[is_frequent], "pivot": pivots}


def _build_postings(
    sets: Ragged, row_hashes: np.ndarray, common: CommonShingles, num_buckets: int
) -> pa.RecordBatch:
    """Return one row per bucket, with its postings' codes and row hashes packed as bytes."""
    row_hashes = np.repeat(row_hashes, sets.sizes)
    codes = sets.values.astype(np.int32)
    bucket_ids = (sets.values >> 32) % num_buckets + num_buckets
    salted_indices, common_indices = _lookup_hashes(sets.values, common.shingles)
    codes[salted_indices], bucket_ids[salted_indices] = (
        common_indices,
        row_hashes[salted_indices] % num_buckets,
    )
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(2 * num_buckets)), kind="stable"
    )
    runs = group_equal_runs(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": runs.values[runs.offsets[:-1]] - num_buckets,
            "codes": Ragged(codes[order], runs.offsets).to_binary(),
            "routes": Ragged(row_hashes[order], runs.offsets).to_binary(),
        }
    )


def _find_shared_postings(
    codes: np.ndarray, row_hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row hash, level and pivot of each posting whose code occurs more than once."""
    keys = codes.astype(np.int64) << 32
    keys |= np.arange(len(keys))
    keys.sort()
    runs = group_equal_runs(keys >> 32)
    shared = Ragged(keys, runs.offsets).take(np.flatnonzero(runs.sizes > 1))
    shared_row_hashes = row_hashes[shared.values & (2**32 - 1)]
    pivots = np.minimum.reduceat(shared_row_hashes, shared.offsets[:-1])
    return (
        shared_row_hashes,
        np.repeat(_frequency_level(shared.sizes), shared.sizes),
        np.repeat(pivots, shared.sizes),
    )


def _count_postings(
    row_hashes: np.ndarray, levels: np.ndarray, pivots: np.ndarray
) -> pa.Table:
    postings = pa.table({"route": row_hashes, "level": levels, "pivot": pivots})
    counts = postings.group_by(postings.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "shingles"})


def _frequency_level(doc_frequencies: np.ndarray) -> np.ndarray:
    """Bin document frequencies on a log2 scale so shingles from the same passage stay together."""
    return np.log2(doc_frequencies).astype(np.int8)


def _lookup_hashes(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching hashes in both arrays, prefiltering on their low bits."""
    mask = 2 ** (len(sorted_keys).bit_length() + 4) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[sorted_keys & mask] = True
    candidate_indices = np.flatnonzero(prefilter[values & mask])
    key_indices = np.minimum(
        np.searchsorted(sorted_keys, values[candidate_indices]), len(sorted_keys) - 1
    )
    is_match = sorted_keys[key_indices] == values[candidate_indices]
    return candidate_indices[is_match], key_indices[is_match]


def _to_single_list_array(columns: dict) -> pa.Array:
    records = pa.record_batch(columns).to_struct_array()
    return pa.ListArray.from_arrays([0, len(records)], records)
