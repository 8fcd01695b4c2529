"""Readers: landed tables, response bodies, catalogue documents and catalogue files."""
