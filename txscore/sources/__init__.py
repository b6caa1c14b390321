"""Readers and writers: feed lines, topic records, history, CSV, models."""
