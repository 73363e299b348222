"""Jobs that orchestrate reads, transformations and writes. All are safe to rerun."""
