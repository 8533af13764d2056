"""Structured Streaming jobs over arriving notification lines.

Lines arrive as Parquet files in a landing folder (one or more files per
delivery).  Each job reads them with ``readStream``, keeps its state in the
checkpoint folder it is given, and writes results so that a restart from the
checkpoint neither loses nor repeats lines:

* aggregates run in update mode; every micro-batch writes its changed rows
  under its batch id, and the current result is, per key, the row of the
  latest batch (:mod:`casemart.streaming.sinks`);
* re-delivered lines are dropped with streaming deduplication, whose state is
  the set of lines seen, into an exactly-once Parquet file sink;
* the star-schema load grows the dimensions and appends fact segments per
  micro-batch through the warehouse's atomic snapshots.

No line is dropped for lateness, so no watermark is set: the aggregate state
is bounded by the number of keys (months, years, municipalities, files), and
the deduplication state by the number of distinct lines.
"""
