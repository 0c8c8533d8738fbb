"""Readers and writers for capture files, stages, reports, topics and result stores."""
