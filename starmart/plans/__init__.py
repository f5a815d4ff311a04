"""Jobs: each function takes a session and the folder holding the landing tables, reads what it
needs and returns the query's result as a DataFrame (writing to targets where the job loads data)."""
