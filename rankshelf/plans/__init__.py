"""Multi-step batch jobs that read from and write to directories, and are safe to rerun after an interruption."""
