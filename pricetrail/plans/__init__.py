"""The price tracker's models and reports, organized by subject area.

Each package contains DataFrame transformations, a ``queries`` module that runs them on a directory of input
tables, and a ``sql`` module with equivalent reference SQL for the tests.
"""
