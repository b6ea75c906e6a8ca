"""Structured Streaming jobs over landed export files and export records.

Every stream reads a folder of Parquet files as new files arrive, runs with a
checkpoint in the shared checkpoint folder, and writes with exactly-once
semantics: either Spark's file sink (its commit log lists the files of each
batch) or ``foreachBatch`` writes that a replayed batch repeats identically.
A stopped stream restarted on the same checkpoint resumes after its last
committed batch, so no input is lost or counted twice.
"""
