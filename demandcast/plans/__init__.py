"""Jobs: each takes a Spark session and the folder holding the three input tables and returns a DataFrame."""
