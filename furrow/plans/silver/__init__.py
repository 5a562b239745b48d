"""Cleaned tables: latest revisions applied, calendars aligned, names and ratios added."""
