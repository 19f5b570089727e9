"""Table storage: Parquet folders appended by loads and registered in the Spark catalog."""

from roomledger.store.snapshot import Load, Snapshot
from roomledger.store.store import Store
from roomledger.store.tables import ROOMS, STUDENTS, Table, table_of

__all__ = ["ROOMS", "STUDENTS", "Load", "Snapshot", "Store", "Table", "table_of"]
