"""What every job needs: its input folder, its output store and how to read sheets."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starforge.settings import dataset_root, limit_scan_size
from starforge.sources.store import TableStore
from starforge.sources.tables import read_sheet


@dataclass
class JobContext:
    """Without an ``output_dir`` the tables go to the folder that all jobs over the same sheets share.

    A job that loads tables and then changes them in further commits gives its name as ``own``:
    its tables get a folder of their own there, so that no other job replaces them in between.
    """

    spark: SparkSession
    source_dir: str
    output_dir: str | None = None
    own: str | None = None
    store: TableStore = field(init=False)
    _sheets: dict = field(init=False, default_factory=dict)

    def __post_init__(self):
        limit_scan_size(self.spark)
        if not self.output_dir:
            self.output_dir = dataset_root(self.spark, self.source_dir) + (f"/{self.own}" if self.own else "")
        self.store = TableStore(self.spark, self.output_dir)

    def sheet(self, name: str) -> DataFrame:
        """A staged table of the input folder; each query reads only the columns it needs."""
        if name not in self._sheets:
            self._sheets[name] = read_sheet(self.spark, self.source_dir, name)
        return self._sheets[name]

    def folder(self, name: str) -> str:
        return f"{self.output_dir}/{name}"
