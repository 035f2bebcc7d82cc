"""Role-based column masking and row filtering.

These policies apply to views and exports. They do not enforce access control: anyone who can read the warehouse
files can see all data, so grant each role access only to its own view or export folder.
"""
