"""Sources: event tables, landed lines, topics, generators and user sources."""
