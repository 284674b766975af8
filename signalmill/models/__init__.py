"""Distributed model training: Spark ML estimators, ensembles and join-based factorisations."""
