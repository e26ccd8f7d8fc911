"""Flat and nested master data: football clubs, staff records and programming language user counts."""
