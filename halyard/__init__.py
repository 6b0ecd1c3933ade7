"""halyard: warehouse and pipeline jobs expressed as Spark DataFrame plans.

Four workloads share one package:

* sales: landed CSV lines -> typed, columnar sales table -> revenue roll-ups,
  extremes, rankings and each year's peak month;
* agents: staged support-desk sheets -> typed login and performance tables,
  KPIs, join exports and partitioned / bucketed copies;
* orders: take-away orders -> schema-checked, framed JSON messages on a
  3-partition topic -> validated, decoded, counted and aggregated streams;
* playlists: landed nested JSON documents -> de-duplicated album, song and
  artist tables written as dated CSV folders, plus graph and model jobs.

Layout: ``sources`` read inputs, ``functions`` build column expressions,
``operators`` are reusable DataFrame -> DataFrame building blocks, ``plans``
hold each workload's logic, ``sinks`` write tables and files, ``streaming``
holds the Structured Streaming jobs and ``jobs`` binds everything to tables
in a data folder, one function per named query.
"""

__version__ = "0.1.0"
