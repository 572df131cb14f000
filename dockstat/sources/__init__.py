"""Readers and writers: stored tables, landed feed documents and broker messages."""
