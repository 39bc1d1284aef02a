"""larder: supply-chain analytics for food retail on Apache Spark.

The package reads keyed JSON events from a message log, validates and lands
them (``larder.streaming``), and offers DataFrame jobs over the landed facts:
operating KPIs, latest-state views, demand series features, baseline
forecasts, anomaly scores and topic-routed answers to free-text questions
(``larder.operators``).  ``larder.plans`` binds each job to a table folder so
it can be run by name.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
