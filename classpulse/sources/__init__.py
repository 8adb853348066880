"""Reads of raw tables, log lines and change logs, and the table sinks."""
