"""Load unvalidated console messages into the dispositions table while enforcing its constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchfloor.operators.dispositions import (
    DISPOSITION_COLUMNS,
    validate_dispositions,
    classify_messages,
)
from watchfloor.operators.frames import stack
from watchfloor.schemas import SCHEMAS
from watchfloor.sources.versioned import NO_VERSION, BatchLog
from watchfloor.sources.workspace import materialize


class DispositionTable:
    """A dispositions table stored at ``path``, with an audit log of every loaded message's validation result.

    Each load writes the audit log first, then commits by appending the accepted messages.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = BatchLog(spark, f"{path}/rows", SCHEMAS["dispositions"])
        self._ledger = BatchLog(
            spark, f"{path}/verdicts", f"{SCHEMAS['disposition_feed']}, verdict string"
        )

    def create_if_missing(self, dispositions: DataFrame) -> DispositionTable:
        if self._rows.last_batch() == NO_VERSION:
            self._rows.write(0, dispositions)
        return self

    def dispositions(self) -> DataFrame:
        return self._rows.read().select(*DISPOSITION_COLUMNS)

    def verdicts(self) -> DataFrame:
        """Return one row per loaded message, with its ``verdict``."""
        return self._ledger.read(through=self._rows.last_batch()).drop("batch")

    def quarantine(self) -> DataFrame:
        return self.verdicts().filter(col("verdict") != "accepted")

    def load(self, feed: DataFrame, alarms: DataFrame) -> None:
        """Validate unprocessed messages and append the accepted ones."""
        batch_id = self._rows.last_batch() + 1
        processed_messages = self.verdicts()
        new_messages = feed.distinct().join(
            processed_messages, "message_id", "left_anti"
        )
        existing_df = stack(
            [
                self.dispositions(),
                processed_messages.filter(col("verdict") == "duplicate"),
            ]
        )
        self._ledger.write(
            batch_id,
            classify_messages(
                materialize(validate_dispositions(new_messages, alarms)), existing_df
            ),
        )
        self._rows.write(
            batch_id,
            self._ledger.read(batch_id - 1, batch_id).filter(
                col("verdict") == "accepted"
            ),
        )
