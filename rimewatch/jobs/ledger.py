"""Jobs that maintain the ledger table of capture runs."""

from pyspark.sql import DataFrame

from rimewatch.plans.capture import SignalProfile, closed_runs, init_run_ledger
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import KeyedTable


def ledger_table(folder: Folder) -> KeyedTable:
    """Return the ledger table, which has one row per run."""
    return KeyedTable(folder, keys=("id",))


def register_runs(runs: DataFrame, ledger: KeyedTable) -> None:
    """Insert new runs into the ledger, leaving existing runs unchanged."""
    if ledger.exists():
        runs = runs.join(ledger.read(), "id", "left_anti")
    ledger.upsert(init_run_ledger(runs))


def close_runs(frames: DataFrame, profile: SignalProfile, ledger: KeyedTable) -> None:
    """Close the runs that received frames; ``frames`` must contain all frames of those runs."""
    ledger.upsert(closed_runs(ledger.read(), frames, profile))
