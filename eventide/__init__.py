"""eventide: event-data jobs on Spark DataFrames and Structured Streaming.

Clickstream rankings over sliding windows, keyed sensor streams with watermarks
and state, app-log cleaning and flattening, change-data-capture feeds, keyed
table edits, and file / JDBC / message-queue input and output.

Every job is a function from DataFrames (or a session and a data folder) to a
DataFrame, so Catalyst plans it and the same code serves batch and streams.
"""

__version__ = "0.1.0"
