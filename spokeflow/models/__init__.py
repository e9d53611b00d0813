"""Models that are trained on the trip archive, saved to a folder and used to score new trips."""
