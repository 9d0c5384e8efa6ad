"""The analyses.  Each module offers DataFrame functions (tables in, result
out) and ``run_*`` jobs that read a snapshot folder and return the result."""
