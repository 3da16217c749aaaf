"""Column functions: JSON fields, event times, routing rules and text folding.

All of them are built from Spark SQL expressions, so they run inside
whole-stage code generation on tables and streams alike.
"""
