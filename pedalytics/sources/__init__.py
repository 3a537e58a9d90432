"""Readers and writers: stored tables, the system registry, landed feed
documents, the partitioned activity store, versioned dimensions, JSON export
and the migration of legacy flat files."""
