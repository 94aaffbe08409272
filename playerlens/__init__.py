"""playerlens: player-lifecycle analytics on Spark.

The package turns raw CSV exports of an online gaming operator (players,
deposits, withdrawals, bets and bonus claims) into current facts, a daily
per-player profile, as-of-date features, lifecycle labels and a per-player
overview for BI, with quality gates, contact maintenance, incremental
refreshes and Structured Streaming ingestion.

Layout:

* ``functions``  - column expressions that clean and parse raw text.
* ``sources``    - source specs, table readers, landing files, contact files, storage.
* ``operators``  - DataFrame -> DataFrame steps (staging, facts, profile, features,
  labels, overview, gates, contacts, analytics).
* ``plans``      - runnable jobs that read a table folder and compose the operators.
* ``streaming``  - Structured Streaming ingestion and refresh.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
