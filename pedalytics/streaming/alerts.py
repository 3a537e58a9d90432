"""Continuous failure and backlog alerts with per-feed state.

State per (system, feed): the current run of consecutive failures, the
backlog latch and the time of the last outcome applied.  Rows of a group
are sorted within the micro-batch; outcomes at or before the stored time
are ignored, so a replayed batch emits nothing twice.
"""

from __future__ import annotations

import os
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

from pedalytics.streaming.common import locations, run_available, table_stream

ALERT_SCHEMA = (
    "system string, feed string, polled_at timestamp, kind string, event string, "
    "failures int, error string, cap_dropped int"
)
STATE_SCHEMA = "run int, latched boolean, last_ts timestamp"
ALERT_COLUMNS = ["system", "feed", "polled_at", "kind", "event", "failures", "error", "cap_dropped"]

# The state function runs in Python workers; shipping this module's code
# with the task means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def alert_events(rows: pd.DataFrame, run: int, latched: bool, threshold: int):
    """Apply one feed's outcomes (sorted by time) to its state; return the
    events and the new state.  Shared by the stream and its tests."""
    events = []
    for r in rows.itertuples(index=False):
        if pd.isna(r.ok):
            continue
        if not bool(r.ok):
            run += 1
            if run == threshold:
                events.append(("failure", "FAILURE", threshold, r.error, None, r.polled_at))
        else:
            if run >= threshold:
                events.append(("failure", "RECOVERED", run, None, None, r.polled_at))
            run = 0
        if not pd.isna(r.cap_dropped):
            dropped = int(r.cap_dropped)
            new = True if dropped > 1 else False if dropped == 0 else latched
            if new != latched:
                events.append(("backlog", "BACKLOG" if new else "RECOVERED", None, None, dropped, r.polled_at))
            latched = new
    return events, run, latched


def _update(threshold: int):
    def update(key, batches, state):
        system, feed = key
        run, latched, last_ts = (0, False, None)
        if state.exists:
            run, latched, last_ts = state.get
        rows = pd.concat(list(batches), ignore_index=True).sort_values("polled_at", kind="stable")
        if last_ts is not None:
            rows = rows[rows["polled_at"] > pd.Timestamp(last_ts)]
        events, run, latched = alert_events(rows, int(run), bool(latched), threshold)
        if len(rows):
            last_ts = rows["polled_at"].iloc[-1]
        state.update((int(run), bool(latched), last_ts))
        out = pd.DataFrame(
            [(system, feed, ts, kind, ev, fails, err, dropped) for kind, ev, fails, err, dropped, ts in events],
            columns=ALERT_COLUMNS,
        )
        out["failures"] = out["failures"].astype("Int32")
        out["cap_dropped"] = out["cap_dropped"].astype("Int32")
        yield out

    return update


def feed_alert_stream(outcomes: DataFrame, threshold: int = 5) -> DataFrame:
    """Alert events from a stream of poll outcomes."""
    return outcomes.groupBy("system", "feed").applyInPandasWithState(
        _update(threshold), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def stream_feed_alerts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, checkpoint: str | None = None,
    threshold: int = 5, once: bool = True,
) -> DataFrame:
    """Append failure and backlog events from the poll-outcome stream to
    the alert table; state and progress live in the checkpoint."""
    out, ck = locations(spark, data_dir, "alerts", warehouse, checkpoint)
    events = feed_alert_stream(table_stream(spark, data_dir, "poll_results"), threshold)
    writer = events.writeStream.format("parquet").option("path", out).outputMode("append")
    run_available(writer, os.path.join(ck), once)
    return spark.read.schema(ALERT_SCHEMA).parquet(out).select(*ALERT_COLUMNS)
