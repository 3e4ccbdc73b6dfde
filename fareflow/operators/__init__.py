"""Distributed building blocks shared by the queries."""
