"""End-to-end jobs.

Each job takes a session and the folder holding the telemetry exports, and
returns its result as a lazy DataFrame.  Jobs that also maintain a stored
table (procedure_stats, candidates, usage history, ...) take an optional
``store`` folder and write to it only when one is given.
"""
