"""Column expressions shared by the jobs: exact money, dates and text rules."""
