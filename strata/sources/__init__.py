"""Readers and writers: stored tables, landing-directory CSV feeds, the event log, the catalog."""
