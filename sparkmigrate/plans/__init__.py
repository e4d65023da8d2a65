"""Jobs of the library: each function takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns the job's result DataFrame."""
