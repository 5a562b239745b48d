"""Readers and writers for raw tables, CSV, landed downloads, stored layers and exports."""
