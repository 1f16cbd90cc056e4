"""Table-level building blocks shared by the jobs."""
