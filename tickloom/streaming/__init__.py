"""Structured Streaming jobs that incrementally update warehouse tables as rows arrive.

Each job takes a stream and a warehouse and returns a writer with its sink and checkpoint configured.
The caller sets the trigger and starts the query. Rows can arrive months late and must still be processed,
so there are no watermarks. To avoid an unbounded state store, state is kept in partitioned tables, and
each micro-batch reads only the partitions it affects. Every sink is idempotent, so restarting from
the checkpoint causes no data loss or duplicates.
"""
