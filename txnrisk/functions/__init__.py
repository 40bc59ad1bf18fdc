"""Column-level helpers shared by the operators: time, history scans, patterns."""
