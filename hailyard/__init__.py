"""hailyard: a Spark warehouse for ride-hail trip records.

Layers: `sources` (readers, warehouse tables, run log), `functions`
(column expressions), `operators` (ingest, cleaning, star, reports,
checks), `plans` (derived star, builds, views, jobs) and `streaming`.
"""
