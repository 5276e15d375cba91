"""Readers of landed releases: tables, loose files, archives and their lines."""
