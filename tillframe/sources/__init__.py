"""Readers and writers: source tables, workbooks, warehouse tables and CSV reports."""
