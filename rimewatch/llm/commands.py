"""Subcommands of ``python -m rimewatch.llm``, one per corpus operator.

Each job reads a Parquet table of documents and writes to an output directory that must not exist
yet. Jobs that output documents can be chained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.llm import fingerprints, licenses
from rimewatch.llm.corpus import repartition_if_small
from rimewatch.llm.jaccard.join import DEFAULT_SETTINGS, drop_near_duplicates
from rimewatch.llm.jaccard.space import JoinSettings
from rimewatch.llm.mixing import mix_sources
from rimewatch.llm.quality import drop_low_quality
from rimewatch.llm.randomness import build_labelled_samples, train_randomness_model
from rimewatch.llm.secret_scan import SecretScanner, redact_secrets
from rimewatch.llm.sentence_pieces import with_piece_ids
from rimewatch.llm.sharding import with_shards, write_shards
from rimewatch.llm.token_counts import with_token_counts
from rimewatch.llm.token_files import write_token_files
from rimewatch.sources.folders import Folder

Report = dict[str, int]


def filter_quality(spark: SparkSession, *, documents: str, output: Folder) -> Report:
    """Keep the documents that pass all quality rules."""
    return _write_and_count(drop_low_quality(_read(spark, documents)), output)


def deduplicate(
    spark: SparkSession,
    *,
    documents: str,
    output: Folder,
    similarity: float = DEFAULT_SETTINGS.threshold,
    shingle_words: int = DEFAULT_SETTINGS.shingle_words,
) -> Report:
    """Remove exact and near duplicates, keeping the lowest document ID in each cluster."""
    settings = JoinSettings(threshold=similarity, shingle_words=shingle_words)
    return _write_and_count(
        drop_near_duplicates(_read(spark, documents), settings), output
    )


def redact(
    spark: SparkSession, *, documents: str, output: Folder, labelled: str | None = None
) -> Report:
    """Replace passwords, keys and other random-looking strings with a placeholder."""
    docs = _read(spark, documents)
    samples = spark.read.parquet(labelled) if labelled else build_labelled_samples(docs)
    return _write_and_count(
        redact_secrets(docs, SecretScanner(train_randomness_model(samples))), output
    )


def mix(
    spark: SparkSession,
    *,
    documents: str,
    weights: str,
    output: Folder,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> Report:
    """Upsample or downsample documents so each source's share of words matches its weight."""
    source_weights = spark.read.csv(
        weights,
        "source string, weight double",
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return _write_and_count(
        mix_sources(_read(spark, documents), source_weights, volume, max_epochs, seed),
        output,
    )


def shard(
    spark: SparkSession,
    *,
    documents: str,
    output: Folder,
    shards: int,
    slack: float = 0.0,
) -> Report:
    """Partition documents into shards and write one directory per shard."""
    sharded = with_shards(
        _read(spark, documents), shards, tie_break=["text"], slack=slack
    )
    return {"rows": write_shards(sharded, output).count()}


def fingerprint(
    spark: SparkSession,
    *,
    documents: str,
    output: Folder,
    samples: int = fingerprints.DEFAULT_NUM_HASHES,
    seed: int = 0,
) -> Report:
    """Write each document's weighted MinHash fingerprint for similarity estimation."""
    fingerprinted = fingerprints.with_fingerprints(
        _read(spark, documents), samples, seed
    )
    return _write_and_count(fingerprinted.select("doc_id", "fingerprint"), output)


def scan_licenses(
    spark: SparkSession,
    *,
    documents: str,
    output: Folder,
    containment: float = licenses.CONTAINMENT_THRESHOLD,
) -> Report:
    """Write the license notices detected in each document."""
    return _write_and_count(
        licenses.scan_licenses(_read(spark, documents), threshold=containment), output
    )


def count_tokens(
    spark: SparkSession, *, documents: str, tokenizer: str, output: Folder
) -> Report:
    """Write each document's BPE token count and report the total."""
    docs_with_counts = with_token_counts(_read(spark, documents), tokenizer)
    counts = output.write_parquet(docs_with_counts.select("doc_id", "n_tokens"))
    return {"rows": counts.count(), "tokens": _total(counts, "n_tokens")}


def encode(
    spark: SparkSession, *, documents: str, model: str, output: Folder
) -> Report:
    """Write the documents with their SentencePiece token IDs."""
    return _write_and_count(with_piece_ids(_read(spark, documents), model), output)


def pack_tokens(
    spark: SparkSession, *, documents: str, tokenizer: str, end_id: int, output: Folder
) -> Report:
    """Write the documents' BPE token IDs as bit-packed files for training."""
    files = write_token_files(_read(spark, documents), output, tokenizer, end_id)
    return {"rows": _total(files, "n_documents"), "tokens": _total(files, "n_tokens")}


def _read(spark: SparkSession, documents: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(documents))


def _write_and_count(rows: DataFrame, output: Folder) -> Report:
    return {"rows": output.write_parquet(rows).count()}


def _total(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0
