"""Jobs over the raw credit tables: rollups, the feature matrix, training and scoring.

Each job takes the folder holding the raw tables and returns a DataFrame; jobs
that produce tables also write them below the session's output folder.
"""
