"""rowvec: keep vector embeddings of table rows current as the rows change, on Spark.

The package renders records of an operational payment platform (account holders
and two-leg payment transactions) as labelled text, encodes the text in Arrow
batches with a pluggable encoder, and maintains keyed Parquet tables of records
and their vectors from snapshots and change feeds, in batch and with Structured
Streaming. It also parses and flattens the JSON columns of those records, turns
payment instructions into paired outbound and inbound transactions, checks data
quality, and answers similarity, clustering and payment-graph questions over
the stored vectors and legs.

Layout:

* ``functions``  - Column-level building blocks (text, encoders, JSON, vectors).
* ``operators``  - DataFrame -> DataFrame operators built from those blocks.
* ``sources``    - table loading, chunked snapshot scans, CSV and JDBC I/O.
* ``streaming``  - continuous jobs with checkpointed, keyed upserts.
* ``plans``      - named jobs ``job(spark, tables_dir, ...)`` over table folders.
"""

__version__ = "0.1.0"
