"""Clustering, survivorship, harmonisation, identity, change sets and checks."""
