"""staywise: predict which users of a short-video app come back, on Spark.

The package turns raw registration, launch, creation and interaction logs into
labelled rolling cohorts and point-in-time per-user features, trains and
validates tree models with ``pyspark.ml``, and blends, ranks and selects scored
users. Every step is a DataFrame job that keeps its work distributed.

Modules:

* ``sources`` reads the logs and raw lines and writes tables, scores and lists.
* ``functions`` holds small column-expression helpers.
* ``operators`` holds the DataFrame -> DataFrame building blocks.
* ``plans`` composes operators into feature tables and whole jobs.
* ``models`` trains, validates and scores learners.
* ``streaming`` maintains daily counts from logs read as streams.
"""

from staywise.config import ANCHORS, WINDOW, HORIZON, LAST_DAY

__all__ = ["ANCHORS", "WINDOW", "HORIZON", "LAST_DAY"]
