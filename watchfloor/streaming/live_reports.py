"""Site reports updated incrementally as alarms and dispositions arrive.

These reports accept arbitrarily late data, so streaming state could never be evicted. Totals are stored in
tables instead. Each batch is aggregated to counts per camera and day, which are added to the affected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, desc, explode, lit
from pyspark.sql.streaming import StreamingQuery

from watchfloor.functions.times import utc_date
from watchfloor.operators.frames import stack
from watchfloor.operators.ordered import top_n_per_key
from watchfloor.operators.restriction import SemiJoinFilter
from watchfloor.operators.verdicts import camera_owners
from watchfloor.schemas import FALSE_ALARM
from watchfloor.sources.versioned import KeyedTable
from watchfloor.sources.workspace import materialize
from watchfloor.streaming.base import EVERY_MINUTE, StreamJob, Trigger


class FalseAlarmRateStream(StreamJob):
    """Maintains each site's rolling false-alarm rate over ``days`` days. Late dispositions update past windows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        alarms: DataFrame,
        cameras: DataFrame,
        days: int = 7,
    ) -> None:
        super().__init__(spark, path)
        self.alarms = alarms
        self.cameras = cameras
        self.days = days
        schema = "site_id bigint, last_date date, disposition_count bigint, false_alarm_count bigint"
        self._windows = KeyedTable(
            spark,
            f"{path}/windows",
            schema,
            ["site_id", "last_date"],
            sort_by=["last_date"],
        )

    def start(
        self, dispositions: DataFrame, *, trigger: Trigger = EVERY_MINUTE
    ) -> list[StreamingQuery]:
        return [
            self._each_batch(
                "windows",
                dispositions.select("alarm_id", "outcome"),
                self._add,
                trigger,
            )
        ]

    def rates(self) -> DataFrame:
        rate = col("false_alarm_count") / col("disposition_count")
        return self._windows.read().drop("batch").withColumn("false_alarm_rate", rate)

    def _add(self, dispositions: DataFrame, batch_id: int) -> None:
        dispositions = materialize(dispositions)
        increments = (
            dispositions.join(
                SemiJoinFilter(dispositions.select("alarm_id"))(self.alarms), "alarm_id"
            )
            .groupBy("camera_id", utc_date("alarm_ts").alias("alarm_date"))
            .agg(
                count("*").alias("judged"),
                count_if(col("outcome") == FALSE_ALARM).alias("false_alarms"),
            )
            .join(self.cameras, "camera_id")
            .withColumn("days_later", explode(lit(list(range(self.days)))))
            .groupBy("site_id", date_add("alarm_date", "days_later").alias("last_date"))
            .agg(
                F.sum("judged").alias("disposition_count"),
                F.sum("false_alarms").alias("false_alarm_count"),
            )
        )
        self._windows.add(batch_id, increments)


class TopSitesStream(StreamJob):
    """Maintains the top ``size`` sites by alarm count for each UTC date. Ties go to the lower site id."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cameras: DataFrame,
        sites: DataFrame,
        size: int = 10,
    ) -> None:
        super().__init__(spark, path)
        self.owners = camera_owners(cameras, sites)
        self.size = size
        site_fields = "site_id bigint, customer_id bigint, alarm_count bigint"
        totals_schema = f"alarm_date date, {site_fields}"
        ranking_schema = f"alarm_date date, site_rank int, {site_fields}"
        date_cols = ["alarm_date"]
        self._totals = KeyedTable(
            spark,
            f"{path}/totals",
            totals_schema,
            [*date_cols, "site_id", "customer_id"],
            date_cols,
        )
        self._boards = KeyedTable(
            spark,
            f"{path}/boards",
            ranking_schema,
            [*date_cols, "site_rank"],
            date_cols,
        )

    def start(
        self, alarms: DataFrame, *, trigger: Trigger = EVERY_MINUTE
    ) -> list[StreamingQuery]:
        return [
            self._each_batch(
                "boards", alarms.select("camera_id", "alarm_ts"), self._add, trigger
            )
        ]

    def boards(self) -> DataFrame:
        return self._boards.read().drop("batch")

    def _add(self, alarms: DataFrame, batch_id: int) -> None:
        camera_counts = alarms.groupBy(
            "camera_id", utc_date("alarm_ts").alias("alarm_date")
        ).count()
        grouped_by_site = camera_counts.join(self.owners, "camera_id").groupBy(
            *self._totals.keys
        )
        self._totals.add(
            batch_id, grouped_by_site.agg(F.sum("count").alias("alarm_count"))
        )

        # Totals only increase, so a day's new ranking needs only its previous top sites and the sites just updated.
        updated_totals = self._totals.changed(batch_id - 1, batch_id)
        prev_top_sites = self._boards.matching(
            updated_totals.select("alarm_date").distinct(), batch_id - 1
        )
        unchanged_sites = prev_top_sites.join(
            updated_totals, ["alarm_date", "site_id"], "left_anti"
        )
        order_by = [desc("alarm_count"), "site_id"]
        self._boards.upsert(
            batch_id,
            top_n_per_key(
                stack([updated_totals, unchanged_sites]),
                ["alarm_date"],
                order_by,
                self.size,
                "site_rank",
            ),
        )
