"""Readers and writers: catalog tables, CSV, SQL text, JDBC and workbooks."""
