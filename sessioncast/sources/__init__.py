"""Readers and writers: play log, raw log lines, series snapshots, forecast files, models."""
