"""End-to-end jobs. Each takes a session and the folder of the input tables
(``<folder>/<name>.parquet``) and returns its result as a DataFrame; jobs that
write tables, files or topics put them below the session's work folder."""
