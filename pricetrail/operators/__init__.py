"""General-purpose DataFrame operators that Spark has no built-in for. They contain no pricing logic.

Columns are passed by name. Names must be plain SQL identifiers, and those with a leading underscore are reserved.
"""
