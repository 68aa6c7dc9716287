"""Jobs that load reference data: products, batches and weather snapshots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.plans.messages import accepted, rejected
from rimewatch.plans.products import LOADED, validate_batches, validate_products
from rimewatch.plans.weather import FILE_PATTERN, SNAPSHOT_COLUMNS, validate_documents
from rimewatch.session import cached
from rimewatch.sources.files import read_documents
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import (
    AppendTable,
    KeyedTable,
    VersionedTable,
    generate_change_name,
)


@dataclass(frozen=True)
class ProductTables:
    """The product and batch tables, plus a quarantine table for rows that failed validation."""

    products: KeyedTable
    batches: KeyedTable
    quarantine: VersionedTable

    @classmethod
    def under(cls, folder: Folder) -> "ProductTables":
        """Return the three tables under a common parent folder."""
        return cls(
            KeyedTable(folder / "products", keys=("product_code",)),
            KeyedTable(folder / "batches", keys=("batch_id",)),
            VersionedTable(folder / "quarantine"),
        )


@dataclass(frozen=True)
class WeatherLoad:
    """Result of a weather load: the inserted snapshots and file counts."""

    inserted: DataFrame
    file_count: int
    inserted_count: int
    rejected_count: int


def sync_products(
    products: DataFrame, batches: DataFrame, tables: ProductTables
) -> DataFrame:
    """Sync the tables to exactly the valid rows of an export and return each row's outcome.

    Products are upserted before their batches and deleted after them, which preserves referential
    integrity throughout the sync.
    """
    validated_products = validate_products(products)
    validated_batches = validate_batches(batches, products)
    if tables.products.exists():
        tables.products.upsert(_filter_valid(validated_products))
        tables.batches.sync(_filter_valid(validated_batches))
        tables.products.sync(_filter_valid(validated_products))
    else:
        tables.products.sync(_filter_valid(validated_products))
        tables.batches.sync(_filter_valid(validated_batches))
    outcomes = _select_outcomes(validated_products, "product", "product_code").union(
        _select_outcomes(validated_batches, "batch", "batch_id")
    )
    tables.quarantine.replace(outcomes.where(F.col("outcome") != LOADED))
    return outcomes.drop("exported_row")


def load_weather_folder(
    source: Folder, snapshots: AppendTable, rejects: VersionedTable
) -> WeatherLoad:
    """Load the weather files in a folder."""
    return load_weather(
        read_documents(source.spark, source.path, FILE_PATTERN), snapshots, rejects
    )


def load_weather(
    documents: DataFrame, snapshots: AppendTable, rejects: VersionedTable
) -> WeatherLoad:
    """Insert a snapshot for each new payload hash and write invalid files to ``rejects``.

    Raises ``FileNotFoundError`` if there are no weather files, which means collection has stopped.
    """
    with cached(validate_documents(documents)) as validated_df:
        file_count, rejected_count = validated_df.agg(
            F.count("*"), F.count("reject_reason")
        ).first()
        if file_count == 0:
            raise FileNotFoundError(f"no file is named like {FILE_PATTERN}")
        rejects.replace(
            rejected(validated_df).select("file_name", "reject_reason", "document_text")
        )
        incoming_snapshots = accepted(validated_df).select(
            *SNAPSHOT_COLUMNS, "document_text", F.current_timestamp().alias("loaded_at")
        )
        inserted = snapshots.insert_unseen(
            incoming_snapshots,
            ["payload_hash"],
            ["file_name"],
            generate_change_name(),
            file_count,
        )
    return WeatherLoad(inserted, file_count, inserted.count(), rejected_count)


def _filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("outcome") == LOADED).drop("outcome")


def _select_outcomes(
    validated_df: DataFrame, entity: str, key_column: str
) -> DataFrame:
    exported_row = F.struct(*validated_df.drop("outcome").columns)
    return validated_df.select(
        F.lit(entity).alias("entity"),
        F.col(key_column).alias("entity_key"),
        "product_code",
        "outcome",
        F.to_json(exported_row).alias("exported_row"),
    )
