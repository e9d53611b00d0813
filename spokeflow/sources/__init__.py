"""Readers and writers for landing files, the catalog, curated folders, snapshots and stored tables.

This package never overwrites or deletes existing data at the paths it is given. Output is staged
in a hidden folder and committed by renaming, so a job that fails midway leaves no partial output.
"""
