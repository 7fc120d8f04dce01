"""feewatch: fee control for bank operations on Spark.

Given operations, effective-dated tariff rules and what the billing side actually charged, the
library finds the rule in force for each operation, prices it in exact decimals, compares the
result with the billed fee and classifies the difference.  Everything is expressed as lazy
DataFrame plans so Catalyst can prune, push down and pick join strategies.

Sub-packages:

* ``functions``  column expressions (fee formula, version labels, calendar helpers)
* ``operators``  DataFrame-to-DataFrame building blocks (rule lookup, control, summaries, checks)
* ``sources``    readers and writers (parquet tables, CSV, JDBC, catalog tables, publishing)
* ``plans``      multi-step jobs (report bundles, the SQL mart, raw loads, incremental merge)
* ``streaming``  Structured Streaming versions of the control
* ``ledgers``    charge, adjustment and incident ledgers derived from rated operations and labels
* ``models``     the learned issue-risk score (Spark ML)
* ``control_sql`` the queries restated in SQL, used by the tests as independent checks
* ``jobs``       one function per named query, taking ``(spark, data_dir)``
* ``cli``        command line for scheduled report, mart and raw-load runs
"""

__version__ = "0.1.0"
