"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output, and the input table directory. All stages
process full texts of any length and pass other columns through, regardless of their names or null
values. Only the last stage adds columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.llm.corpus import repartition_if_small, stored, unwrap_row, sanitize_text
from rimewatch.llm.jaccard.join import drop_near_duplicates
from rimewatch.llm.mixing import mix_sources, assign_cyclic_weights
from rimewatch.llm.quality import drop_low_quality
from rimewatch.llm.queries import (
    MAX_EPOCHS,
    MIX_VOLUME,
    SENTENCEPIECE_MODEL,
    SOURCE_WEIGHTS,
    tokenizer_file,
)
from rimewatch.llm.randomness import build_labelled_samples, train_randomness_model
from rimewatch.llm.secret_scan import SecretScanner, redact_secrets
from rimewatch.llm.sentence_pieces import with_round_trip
from rimewatch.session import build_session
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import VersionedTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped, thresholds are inclusive, and duplicates pass or fail alike.
    """
    return drop_low_quality(repartition_if_small(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar texts, keeping the row with the smallest id in each group.

    For duplicate rows or ids, the first row ordered by text is kept. Rows with a null id are always
    kept, and null or empty texts never count as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    return redact_secrets(
        docs, SecretScanner(train_randomness_model(build_labelled_samples(docs)))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; copies keep their doc_id.

    Null is treated as a separate source, texts with no words are dropped, and copies are
    distributed evenly across duplicate rows.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``ids``, ``n_tokens`` and the round-trip flag ``is_lossless``.

    Null or empty texts have no ids. Existing columns with these names are overwritten.
    """
    wrapped = repartition_if_small(docs).select(F.struct("*").alias("row"), "text")
    encoded = with_round_trip(wrapped, tokenizer_file(SENTENCEPIECE_MODEL)).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "is_lossless": F.col("decoded") == sanitize_text(),
        }
    )
    return unwrap_row(encoded, "ids", "n_tokens", "is_lossless")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder that the result is published in"
    )
    args = parser.parse_args()
    spark = build_session("rimewatch-corpus")
    VersionedTable(Folder(spark, args.output)).replace(run(spark, args.data))


if __name__ == "__main__":
    main()
