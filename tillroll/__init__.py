"""tillroll: sales reporting and customer retention on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own expressions, so Catalyst can prune columns, push filters into the
Parquet scan and pre-aggregate before each shuffle.  Jobs that read tables
from a folder live in :mod:`tillroll.jobs`; ``python -m tillroll`` runs them
from a shell.
"""

__version__ = "0.1.0"
