"""tillroll: customer analytics on retail invoice lines, built on Spark.

The library cleans raw invoice lines, profiles them, computes revenue figures
and trends, condenses purchases into recency / frequency / monetary (RFM)
values per customer, scores and segments customers, and labels, trains,
evaluates and serves churn models with Spark ML. A typed ingest path turns a
text feed of new invoice lines into the same typed lines, in batch and as a
Structured Streaming job.

Layout:
    sources/    readers and writers with explicit schemas
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs: read tables, run operators, write stage tables
    streaming/  Structured Streaming jobs over the invoice feed

Run a job from the command line with ``python -m tillroll JOB DATA_DIR``
(``--list`` shows them all).
"""

__version__ = "0.1.0"
