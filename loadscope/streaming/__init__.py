"""Structured Streaming forms of the polling jobs.

Each stream reads an export folder as a file stream (new files are new polls),
joins the static catalog and lists, and writes to a checkpointed sink.  A poll
must arrive whole in one file per source, so a poll is never split across
micro-batches.  Every ``run_*`` helper starts the query with an
``availableNow`` trigger, waits for it and returns what the sink holds.
"""
