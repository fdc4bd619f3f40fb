"""Readers and writers: tag feeds, id lists, text lines and table snapshots."""
