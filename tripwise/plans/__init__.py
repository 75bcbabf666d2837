"""Whole jobs: each reads the raw tables under ``root`` and returns a DataFrame.

Jobs that store results take an optional output folder; by default they write under
the session's shared checkpoint folder (see ``sources.workspace``) and return the
stored result read back.
"""
