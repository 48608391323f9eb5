"""Readers and writers: landed CSV files, stored tables, CSV exports and serving collections."""
