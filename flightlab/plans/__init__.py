"""End-to-end batch jobs that persist their results and can be restarted after an interruption."""
