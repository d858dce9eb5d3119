"""Structured Streaming versions of ingest, backlog counts, daily counts, the
disparity alert and ledger append.

Every query keeps its progress and state in a checkpoint folder and writes
through a sink that is idempotent per micro-batch (Spark's file sink, or
``foreachBatch`` into folders numbered by batch id), so a query stopped at any
point resumes without losing or repeating rows.
"""
