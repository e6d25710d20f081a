"""Spark SQL expression builders.

These functions take and return SQL expression strings that use only built-in functions, so execution stays in
the JVM. Strings are used instead of ``Column`` objects because a mapping such as the log table has over a thousand
expression nodes: a string reaches the JVM in one call, while building the equivalent objects takes seconds.
"""
