"""Session settings the jobs are designed for.

The jobs rely on adaptive query execution for three things: picking a
broadcast join only after the runtime size of a side is known, splitting
skewed shuffle partitions (one artist or key may hold a large share of the
chart), and coalescing small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app: str = "cadenza", settings: dict[str, str] | None = None,
                  **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings, then ``settings``, then ``conf``.

    ``master=None`` keeps the master chosen by ``spark-submit``.  ``settings``
    holds exact keys; keyword names use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    merged = dict(RECOMMENDED_CONF)
    merged.update(settings or {})
    merged.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
