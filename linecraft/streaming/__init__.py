"""Structured Streaming versions of the jobs.

Streams read line tables as they arrive (``read_line_stream``) and write
through ``foreachBatch`` into output tables whose folders are keyed by the
micro-batch id (see ``linecraft.streaming.tables``).  Spark replays an
unfinished batch with the same id and the same input after a restart.  The
replay writes a new attempt, of which readers use one, so outputs are
exactly-once; progress itself lives in each query's checkpoint folder.
"""
