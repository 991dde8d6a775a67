"""Incremental versions of the jobs, driven by Structured Streaming.

All streaming jobs share one sink pattern: ``foreachBatch`` writes each
micro-batch into a folder partition named after its epoch, with dynamic
partition overwrite.  A micro-batch that is retried after a failure rewrites
its own partition instead of appending twice, and the query checkpoint
records which epochs are done, so a restart neither loses nor repeats input.
"""
