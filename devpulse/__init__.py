"""devpulse: daily active devices for app activity logs, on Spark.

The library collects JSON app logs posted to a collector, keeps one startup per
device per day in a serving table plus per-day sets of seen devices, and reports
daily active devices, their hourly split and new devices. Every step is a
DataFrame transform built from Spark's own expressions, so the same code runs in
batch jobs and in Structured Streaming.

Packages:

- ``functions``: column expressions (form bodies, JSON logs, epoch times, dates).
- ``sources``: table readers and the sinks that keep the stores (topics, archive,
  serving table, seen sets).
- ``operators``: DataFrame-to-DataFrame steps (collect, decode, dedup, metrics,
  repairs, topic health).
- ``plans``: whole batch jobs over a folder of tables.
- ``streaming``: the streaming jobs.
"""

__version__ = "0.1.0"
