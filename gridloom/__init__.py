"""Energy-system model data preparation on Spark.

The package turns national parameter deliveries, a crosswalk from national to
shared technology names, an existing base model and a short structure spec
into the input tables of a multi-country energy-system model.  Every job is a
DataFrame plan: the work is done by Spark's joins, aggregations, windows and
Structured Streaming, so the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   -- typed readers and writers for the input tables, model CSV
  files and JSON documents.
* ``functions`` -- column expressions: code builders, numeric text parsing,
  significant-digit rounding.
* ``operators`` -- reusable relational building blocks (keep-latest, upsert,
  crosswalk mapping, edge templates, graph iterations).
* ``plans``     -- the jobs themselves, one function per result table.
* ``streaming`` -- continuous versions of the national-delivery jobs.
"""

from gridloom.settings import HORIZON, MODEL_TIMESLICES, GLOBAL_REGION

__all__ = ["HORIZON", "MODEL_TIMESLICES", "GLOBAL_REGION"]
