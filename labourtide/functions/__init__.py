"""Column expressions. All are native, so they stay inside whole-stage code generation.

Their arguments are column names or SQL expressions. Formulas read best as SQL, and reach the JVM in one call.
"""
