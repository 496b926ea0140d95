"""paddock: batch analytics for motor-racing championship feeds on Spark.

The package turns weekly feed deliveries (circuits, races, teams, drivers,
results, qualifying, pit stops and lap times) into processed tables, keeps
them current by full refresh, partition overwrite or keyed upsert, and
derives wide race results, season standings, leaderboards and lap analytics.

Layout:

* ``sources``    feed declarations and readers for raw and delivered files
* ``functions``  column expressions (names, timestamps, lap clocks)
* ``operators``  reusable DataFrame operators (latest version, ranks, sketches)
* ``tables``     sinks: table writers, partition overwrite, upsert, views
* ``plans``      the ingestion, presentation, lap and load pipelines
* ``streaming``  Structured Streaming versions of the standings and lap loads
* ``jobs``       one function per job, taking a session and a data folder
"""

__all__ = ["session"]
