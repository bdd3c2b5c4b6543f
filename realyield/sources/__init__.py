"""Read input tables and parse landed feed responses into validated, typed rows."""
