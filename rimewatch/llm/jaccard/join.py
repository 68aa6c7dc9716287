"""Near-duplicate clustering and deduplication of documents by Jaccard similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.llm.arrays.words import shingle_sets
from rimewatch.llm.corpus import stored, unwrap_row, sanitize_text
from rimewatch.llm.jaccard.regions import find_region_edges
from rimewatch.llm.jaccard.seeding import assign_initial_regions, compute_corpus_stats
from rimewatch.llm.jaccard.space import JoinSettings
from rimewatch.llm.tasks import BatchFunction, configure_executors, with_batch_columns
from rimewatch.operators.components import connected_components
from rimewatch.operators.joins import broadcast_if_small, join_groups
from rimewatch.operators.rows import first_per_key

DEFAULT_SETTINGS = JoinSettings()


def jaccard_groups(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS, count_links: bool = True
) -> DataFrame:
    """Return doc_id, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their word shingles is at or above the
    threshold. ``component_id`` is the smallest doc_id in the connected component, and ``n_links``
    (added if ``count_links`` is set) is the number of other rows linked directly. There are no
    false negatives; shingles are compared by 64-bit hashes.

    Identical shingle sets are deduplicated before the join. In a very large cluster, pairwise
    comparisons are skipped within the core (sets near its center) and among the outliers (sets with
    mostly unique text). Only the remaining sets are compared with all others, and there are fewer
    of them when ``count_links`` is false.

    A null, empty or wordless text has no links and forms its own component. A row with a null id
    has no links and no component. Duplicate rows are linked to each other, and rows with the same
    id belong to the same component. Empty input produces an empty result.
    """
    configure_executors(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).withColumn("route", F.xxhash64("doc_id", "text"))
    stats = compute_corpus_stats(texts, settings)
    distinct_sets = stored(_deduplicate_sets(stats.documents), "sets")
    assignments = stored(
        assign_initial_regions(texts, stats, distinct_sets, settings), "first-regions"
    )
    members = stored(_build_region_members(texts, assignments, settings), "members")
    links = stored(find_region_edges(members, settings, count_links), "links")

    link_totals = (
        links.select("digest", "doc_id", "links")
        .union(
            distinct_sets.where("copies > 1").select(
                "digest", "doc_id", F.col("copies") - 1
            )
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("neighbour"), F.sum("links").alias("n_links"))
    )
    doc_links = stored(
        join_groups(stats.documents, link_totals, ["digest"], "left").drop(
            "digest", "route"
        ),
        "rows",
    )
    edges = links.select("doc_id", "neighbour").union(
        doc_links.select("doc_id", "neighbour")
    )
    components = connected_components(edges, "doc_id", "neighbour").withColumnRenamed(
        "node", "doc_id"
    )
    return join_groups(doc_links, components, ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate cluster, unchanged.

    Ties on id are broken by text. All rows with a null id are retained.
    """
    keep_flags = (
        jaccard_groups(docs, settings, count_links=False)
        .where(F.col("doc_id").isNotNull())
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
    )
    # Join only on dropped or repeated ids, which can usually be broadcast to avoid shuffling texts.
    duplicate_ids = stored(
        keep_flags.where("NOT stays OR count > 1").drop("count"), "duplicates"
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"), "text")
    deduplicated = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    repeated_ids = duplicate_ids.where("stays")
    if not repeated_ids.isEmpty():
        repeated_rows = rows.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        tie_breakers = ["text", F.col("row").cast("string")]
        deduplicated = deduplicated.union(
            first_per_key(repeated_rows, ["doc_id"], tie_breakers)
        )
    return unwrap_row(deduplicated)


def _deduplicate_sets(documents: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest doc_id and ``copies`` count."""
    return (
        documents.where(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("route", "doc_id").alias("route"),
            F.count("*").alias("copies"),
        )
    )


def _build_region_members(
    texts: DataFrame, assignments: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compute shingles for the assigned sets and return one row per set and region."""

    def make_shingler() -> BatchFunction:
        return lambda batch: {
            "shingles": shingle_sets(batch, settings.shingle_words).to_lists()
        }

    assigned_texts = texts.join(broadcast_if_small(assignments), ["doc_id", "route"])
    deduplicated = first_per_key(assigned_texts, ["digest"], ["route"])
    return with_batch_columns(
        deduplicated, F.col("text"), "shingles array<long>", make_shingler
    ).select(F.inline("places"), "doc_id", "digest", "copies", "novelty", "shingles")
