"""The scored table and the alerts table, both merged from one log of scored rows."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators.catalog import register_table
from txscore.operators.keyed import append_batch, merge, read_keyed, write_partitioned
from txscore.schemas import SCORED_COLUMNS, SCORED_DDL
from txscore.session import remove_folder

_MERGE_DDL = "at DOUBLE, scored STRING, alerts STRING, through BIGINT"


class ResultTables:
    """Result tables under ``scored_path`` and ``alerts_path``, written by one job at a time.

    ``scored`` and ``alerts`` are the folders of the last merge, None before the
    first; a new object goes on from the last merge recorded under
    ``scored_path``. The alerts are the scored table's rows above ``threshold``,
    so that a late or replayed alert never outlives a newer low score.
    """

    def __init__(self, spark: SparkSession, scored_path: str, alerts_path: str | None = None,
                 threshold: float | None = None, columns: Sequence[str] = SCORED_COLUMNS) -> None:
        self.spark, self.columns, self.threshold = spark, columns, threshold
        self.scored_path, self.alerts_path = scored_path, alerts_path
        self._log, self._merges = f"{scored_path}/log", f"{scored_path}/merges"
        self._own: set[str] = set()
        self._outdated: list[str] = []
        merges = read_keyed(spark, self._merges)
        last = None if merges is None else merges.orderBy(F.desc("at")).first()
        self.scored, self.alerts, self.through = (last["scored"], last["alerts"], last["through"]) if last else (None, None, None)

    def append(self, scored: DataFrame, version: Column, batch_id: int = 0) -> None:
        """Add a batch of scored rows; the tables show it after the next merge."""
        append_batch(scored, self._log, columns=self.columns, version=version, batch_id=batch_id)

    def merge(self, through: int | None = None) -> None:
        """Bring both tables up to date in new folders.

        ``through`` is the number of the last batch that is complete; later
        merges start after it. Without it all of the log is taken, and read
        again by the next merge. Folders that this object wrote are removed at
        the second merge after them, when their readers had time to move on.
        """
        name = f"merged-{uuid.uuid4().hex[:12]}"
        scored = f"{self.scored_path}/{name}"
        merge(self.spark, self._log, scored, columns=self.columns, merged=self.scored, after=self.through, through=through)
        alerts = None if self.alerts_path is None else f"{self.alerts_path}/{name}"
        rows = read_keyed(self.spark, scored)
        if alerts is not None and rows is not None:
            write_partitioned(rows.where(F.col("anomaly_score") > F.lit(float(self.threshold))), alerts)
        before = [folder for folder in (self.scored, self.alerts) if folder in self._own]
        self.scored, self.alerts = scored, alerts
        self._own |= {folder for folder in (scored, alerts) if folder}
        if through is not None:
            self.through = through
        record = [(time.time(), self.scored, self.alerts, self.through)]
        self.spark.createDataFrame(record, _MERGE_DDL).coalesce(1).write.mode("append").parquet(self._merges)
        # Only now that both new tables are complete may older ones go.
        for folder in self._outdated:
            remove_folder(self.spark, folder)
        self._outdated = before

    def publish(self, scored_table: str | None, alerts_table: str | None = None, database: str = "default",
                columns_ddl: str = SCORED_DDL) -> None:
        """Point the catalog's tables at the last merge."""
        for name, folder in ((scored_table, self.scored), (alerts_table, self.alerts)):
            if name is not None and folder is not None:
                register_table(self.spark, name, folder, "cluster", database, columns_ddl)
