"""dockyard: warehouse receiving and put-away analytics on Spark.

Every operation is a DataFrame transformation over whole tables:

* ``sources``   - typed table and feed readers, the table store and sinks;
* ``functions`` - reusable column expressions (cleansing, predicates, keyed updates);
* ``operators`` - the domain operators (catalog, imports, ledger, enrichment,
  lifecycle, users, reports);
* ``plans``     - ready-made jobs that load a folder of tables, run an operator
  with a standard configuration and publish the results;
* ``streaming`` - Structured Streaming forms of movement ingest, scan allocation
  and productivity.
"""

__version__ = "0.1.0"
