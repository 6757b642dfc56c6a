"""Column expressions that use only Spark built-ins, so they run in generated JVM code.

They accept columns or column names, and are independent of the session time zone and ANSI mode.
"""
