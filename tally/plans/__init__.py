"""Analytic jobs.  Each module offers pure transforms (DataFrames in, DataFrame
out) and, for each one, a ``*_job(spark, folder, ...)`` function that reads
the source tables of a data folder and runs it.

* ``retail`` - store-chain reports: best sellers per region, revenue trend, store performance.
* ``star`` - the sales star: dimensions, fact, 30-day incremental load, reporting views.
* ``replication`` - copying the order database's tables into the warehouse.
* ``orders`` - the order KPIs and the order, account, rep and web-event queries.
* ``crm`` - the opportunities load (typed, validated, day-partitioned) and its reports.
* ``quality`` - the cleaned customer model, its checks and check-run reports.
* ``users`` - user-table upkeep from batches of insert, update and delete requests.
* ``ingest`` - landed files: SQL dumps, API user files, CSV extracts, images, exports, database loads.
* ``messages`` - message topics as tables: payments, e-commerce, sensors, clicks, Avro orders and users.
"""
