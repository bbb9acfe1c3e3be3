"""Long-running jobs: checkpoints, watermarks, state and idempotent sinks."""
