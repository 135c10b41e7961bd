"""End-to-end batch jobs. Each takes its inputs, settings and an output directory."""
