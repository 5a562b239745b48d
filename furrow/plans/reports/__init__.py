"""Analyst profiles and listings built on the medallion layers."""
