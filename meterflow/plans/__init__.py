"""The trip pipeline: its rules and keys, layer jobs, reports and query entry points."""
