"""Readers: the data folder's tables, landed files (CSV, JSON, SQL dumps,
images), JDBC tables and message topics (batch or stream)."""
