"""eventflow: event-stream analytics as plain Spark DataFrame functions.

Every operator takes and returns a DataFrame, so the same code serves batch
tables and Structured Streaming inputs, and Catalyst sees the whole plan.

Subpackages:
  sources    - readers for the event tables, line landings, topics and generators
  functions  - column expressions: line splitting, parsing, text rendering
  operators  - windows, ordered scans, sessions, joins, routing, user code hooks
  sinks      - text, tagged, topic, SQL upsert and key-value upsert writers
  streaming  - long-running jobs with checkpoints, watermarks and state
  plans      - the named jobs, each a function of (spark, tables_dir)
"""

__version__ = "0.1.0"
