"""feedwright: carrier feed reconciliation and CRM table upkeep on Apache Spark.

The library reads landed carrier status files (headerless CSV, CSV with a
header, XML fragments and fixed-width text), normalizes them into one
canonical feed shape, links feed rows to a master policy table by exact
number, prefix-stripped number and composite identity key, maps carrier
statuses to master statuses and produces the smallest set of sparse master
updates, review cases and exception reports.  Around that core it keeps
file manifests and checkpoints, replays backlogs incrementally with
Structured Streaming, and maintains a few CRM tables (activity timelines,
parent/child opportunities, account counters, exchange-rate histories).

Every operator is a function from DataFrames to DataFrames built from the
public DataFrame API, so Catalyst plans the joins, pushes filters to the
Parquet scans and keeps expressions inside whole-stage code generation.
"""

__all__ = ["AS_OF"]

import datetime as _dt

# Run date used by the jobs when the caller gives none.
AS_OF = _dt.date(2027, 1, 1)
