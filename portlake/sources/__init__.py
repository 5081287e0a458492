"""Readers: landed feed tables, raw yearly files, archives, download pages and stored facts."""
