"""Output sinks. No sink overwrites or deletes a file, so a failed write cannot corrupt a table."""
