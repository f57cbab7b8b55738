"""DataFrame operators of the hourly, history, demographic, visit and evaluation jobs."""
