"""txscore: score Bitcoin transactions for anomalies with Spark.

The library reads raw feed lines, topic records and nested transaction history,
derives six size, value and fee features, standardises them, assigns each
transaction to its nearest k-means centre and scores it by the distance to that
centre. Scored rows and alerts are kept in keyed tables partitioned by cluster
and registered in the Spark catalog for SQL.

Subpackages:

* ``sources``   -- readers and writers for feed lines, topic records, history,
  CSV extracts, stored models and the keyed result tables.
* ``functions`` -- column expressions: JSON checks, array totals, distances.
* ``operators`` -- DataFrame -> DataFrame steps (parse, features, scoring,
  reports, extracts, keyed tables, catalog registration).
* ``plans``     -- whole jobs over a folder of tables, one function per job.
* ``streaming`` -- Structured Streaming relay and scorer.
"""

__version__ = "0.1.0"
