"""Results must not change when shuffle output is lost mid-query, as happens on executor failure."""

import pytest

from tests.support import assert_matches_sql, get_data_dir
from watchfloor.plans import (
    events,
    events_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from watchfloor.session import sql_settings


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (events.number_events, events_sql.LABELLED_ALARMS),
        (events.export_events, events_sql.EXPORTED_EVENTS),
        (events.incremental_event_grouping, events_sql.MERGED_EVENTS),
        (quality.arrival_lateness_profile, quality_sql.LATENESS_PROFILE),
        (reports.operator_response_times, reports_sql.OPERATOR_RESPONSE_TIMES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_after_shuffle_output_loss(
    spark, shuffle_output_keeps_vanishing, query, sql
):
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_matches_sql(
            query(spark, get_data_dir("sf0.01")), get_data_dir("sf0.01"), sql
        )
