"""End-to-end jobs: each reads the input tables from a folder, composes the
operators, and returns (or writes) the result. Every function takes the
session and the folder holding the tables."""
