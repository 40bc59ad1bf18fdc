"""Composite jobs: feature and indicator tables, scoring runs, reports and entry points."""
