"""End-to-end analyses.

Each module holds DataFrame-to-DataFrame functions and, for every report a
team runs, a ``*_job(spark, folder)`` entry point that reads the tables of an
export folder and returns the report as a lazy DataFrame.
"""
