"""Long-term retention: keep recent events in full and roll up older ones into daily totals."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from seclog.functions.events import event_date
from seclog.schemas import DATE, DATED_EVENTS, NUMBER, TEXT, build_schema
from seclog.sources.tables import Table

_TOTALS = build_schema(
    event_date=DATE, index_name=TEXT, detail_file=TEXT, events=NUMBER, bytes_out=NUMBER
)


class Archive:
    """A detail table partitioned by event date, plus daily totals for its expired partitions.

    Each total records its source detail file. A file is therefore counted exactly once even if a
    run is interrupted, and late-arriving events for an expired date are still added.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.detail = Table(spark, f"{path}/detail", DATED_EVENTS, "event_date")
        self.totals = Table(spark, f"{path}/totals", _TOTALS)

    def add(self, events: DataFrame, batch_id: str) -> None:
        """Append curated events to the detail table, once per batch ID."""
        self.detail.append(events.select("*", event_date()), batch_id)

    def expire(self, retention_days: int = 30) -> None:
        """Replace partitions outside the latest ``retention_days`` dates with daily totals.

        Events with a null timestamp never expire.
        """
        self.detail.recover()
        self.totals.recover()
        days = self.detail.days() - {None}
        latest_day = max(days, default=None)
        expired_days = {
            day for day in days if latest_day - day >= timedelta(retention_days)
        }
        if not expired_days:
            return
        expired_rows = self.detail.read(expired_days)
        batch_id = f"expiry-{uuid.uuid4().hex}"
        self.totals.append(self._new_totals(expired_rows), batch_id)
        self.detail.rewrite(expired_rows.limit(0), batch_id, expired_days)

    def report(self) -> DataFrame:
        """Return event and byte totals per date, index and storage ``tier``."""
        detail = self._new_totals(self.detail.read()).withColumn("tier", lit("detail"))
        totals = self.totals.read().withColumn("tier", lit("totals"))
        return (
            detail.unionByName(totals)
            .groupBy("event_date", "index_name", "tier")
            .agg(F.sum("events").alias("events"), F.sum("bytes_out").alias("bytes_out"))
        )

    def _new_totals(self, detail: DataFrame) -> DataFrame:
        detail_file = col("_metadata.file_name").alias("detail_file")
        totals = detail.groupBy("event_date", "index_name", detail_file).agg(
            count("*").alias("events"), F.sum("bytes_out").alias("bytes_out")
        )
        return totals.join(
            self.totals.read(), ["event_date", "detail_file"], "left_anti"
        )
