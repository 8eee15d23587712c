"""End-to-end jobs that read input tables and write datasets under an output directory. All jobs are idempotent."""
