"""Column expressions for keys, names, group lists, flags and timestamps, and key audit views."""
