"""Column expressions: parsing, cleaning, ids and basketball formulas.

Every function here takes and returns ``Column`` objects built from
built-in Spark SQL functions, so they stay inside whole-stage codegen.
"""
