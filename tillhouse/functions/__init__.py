"""Column expressions shared by the jobs: text cleaning, time, keys and money."""
