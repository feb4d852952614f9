"""Analyses built on the warehouse models to answer the People team's recurring questions."""
