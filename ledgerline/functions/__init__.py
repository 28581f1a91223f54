"""Column expressions shared by the jobs: tokens, JSON paths, times, bytes."""
