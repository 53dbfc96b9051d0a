"""Readers and writers: stored tables, landed API pages, the listing API, JDBC."""
