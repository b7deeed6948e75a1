"""Column builders: cleansing, dates, hashing, scoring and banding.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""
