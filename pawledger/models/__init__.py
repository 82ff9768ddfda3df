"""Models fitted to the clinic's tables. Each is trained on aggregates, so fitting takes only one or two table scans."""
