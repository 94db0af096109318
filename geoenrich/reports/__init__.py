"""Hotel and weather reports. Each takes input tables as DataFrames and returns a DataFrame."""
