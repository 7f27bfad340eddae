"""Readers and writers: tables, CSV files, versioned stores and model bundles."""
