"""lendlake: data jobs for a network of lending branches on Apache Spark.

Start with ``lendlake.plans.jobs`` (one function per job, each taking a Spark
session and the folder holding the tables) or ``lendlake.plans.nightly`` for
the whole nightly cycle.
"""

__version__ = "0.1.0"
