"""DataFrame operators: windows, ordered scans, sessions, joins, routing, user code."""
