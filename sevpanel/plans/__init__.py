"""Named queries over a folder of panel tables, and the jobs that write results."""
