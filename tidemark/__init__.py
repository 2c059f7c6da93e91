"""tidemark: Spark jobs that turn messy open-data deliveries into star schemas.

Four projects share one toolkit:

* NYC taxi trips: delivered CSV lines in seven layouts, reject quarantine,
  resumable file-by-file loads and point-in-polygon zone assignment.
* UK GP prescribing: link discovery in catalogue pages, monthly snapshot
  dimensions, dimension upserts and a prefix-fallback chemical lookup.
* Chicago taxi trips: a raw export turned into surrogate-keyed dimensions
  and an insert-only fact with unknown, masked and inferred members.
* A sales starter schema: a seeded generator and its reports.

Every job is a function from DataFrames to a DataFrame; reading and
writing stay at the edges (``tidemark.sources`` and ``tidemark.io``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
