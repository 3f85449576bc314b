"""End-to-end jobs: each function takes a session and the folder of the rating
tables and returns the job's result as a DataFrame."""
