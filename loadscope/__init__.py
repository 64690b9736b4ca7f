"""loadscope: database workload telemetry analytics on Apache Spark.

The library turns exported server telemetry (procedure counter snapshots, index
usage snapshots, performance counters, catalog exports, procedure sources,
request traces and saved execution plans) into tuning answers: which stored
procedures are read-only, which cost the most at peak, how often each table is
read and written, how memory pressure moves, which objects sit deep under a
procedure and what each leaf of a saved plan costs.

Every job is a composition of DataFrame operators; the continuous feeds have
Structured Streaming forms in :mod:`loadscope.streaming`.
"""

__version__ = "0.1.0"
