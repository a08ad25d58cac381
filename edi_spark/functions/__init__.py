"""Column expressions shared by the operators.

Every helper here returns a Spark ``Column`` built from built-in functions,
so the work stays inside the JVM and whole-stage code generation.
"""
