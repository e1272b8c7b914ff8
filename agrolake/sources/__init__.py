"""Readers and writers: the landed tables, files, web sources and JDBC."""
