"""Typed scans, spreadsheet workbooks, JDBC reads and append-only sinks."""
