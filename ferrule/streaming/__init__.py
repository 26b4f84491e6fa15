"""Structured Streaming jobs: headline ingest and scoring, record scoring.

All of them are restartable from their checkpoint folders without loss or
duplicates: row-local jobs write through Spark's file sink (exactly-once
through its commit log); the headline scorer, which aggregates per line
inside each micro-batch, writes each batch to a folder named by its batch
id with overwrite, so a replayed batch replaces its own output.
"""
