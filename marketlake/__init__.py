"""marketlake: a Spark-native daily warehouse for an online marketplace.

Source tables are extracted in full or incrementally by watermark into a
landing zone (with archive, audit trail and event log), read as typed bronze
tables, merged into silver tables (type 1 upserts, type 2 history or full
refreshes, each row flagged valid or not) and summarised into gold marts.

Every transformation is a function from DataFrames to a DataFrame built from
native column expressions, so Catalyst plans each job as a whole; input and
output stay at the edges (``sources``), and the clock is always an argument.

Packages:

* ``functions`` - column-level building blocks (validity, money, geography).
* ``operators`` - reusable relational operators (merges, history, sketches,
  spatial join, connected components).
* ``sources``   - readers and writers (JDBC, landing JSON, bronze, versioned
  tables, audit and event log, manifest).
* ``plans``     - the jobs: silver tables, marts, reports, analytics, the
  ingest run and the whole daily refresh.
* ``streaming`` - Structured Streaming versions of the landing and merge jobs.
"""

__version__ = "0.1.0"
