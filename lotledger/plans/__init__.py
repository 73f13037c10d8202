"""Multi-step batch jobs that read, transform, write and report."""
