"""Tests for the corpus operators. All texts, insults, addresses and keys are synthetic."""
