"""Named jobs.  Each takes (spark, folder) where ``folder`` holds the input
tables, and returns the job's result as a DataFrame.  Where a job's result
can be stated in SQL, the SQL sits beside it as a constant, written for
DuckDB over views named like the tables, and the tests compare the two."""
