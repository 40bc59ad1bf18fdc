"""Readers and writers: domain tables, the fact-table ingest, JSON, text and JDBC."""
