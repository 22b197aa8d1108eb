"""Readers and writers for tables, incoming files, reports and job state on any Hadoop file system."""
