"""Vehicle inventory analytics on Spark.

Daily crawls of dealer inventory become flat, date-partitioned listings, an insert-only
dealer dimension, enriched listings and three reports: each dealer's markup profile,
cars new at low-markup dealers, and new cars with a low markup. Modules:

* ``sources``: readers for landed tables and raw crawler files, and the writers;
* ``functions``: column expressions (snapshot dates, option names, contact channels);
* ``operators``: DataFrame operations (normalisation, dealers, markup samples, reports,
  histories, pages, graphs, as-of-every-date history);
* ``plans``: the jobs, each ``(spark, root) -> DataFrame`` over a folder of landed tables,
  and the daily job;
* ``streaming``: Structured Streaming versions of the daily work.
"""
