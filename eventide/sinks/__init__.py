"""Sinks: console, CSV folders, message topics, JDBC tables, keyed stores and
published table snapshots."""
