"""Sinks: text, task-tagged files, topics, SQL upserts and key-value upserts."""
