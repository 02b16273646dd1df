"""Composed jobs: the reconciliation run and one entry point per report or maintenance job."""
