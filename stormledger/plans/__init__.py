"""End-to-end jobs that read inputs, apply the operators and write results."""
