"""The streaming job, idempotent micro-batch sinks and stateful stream operators."""
