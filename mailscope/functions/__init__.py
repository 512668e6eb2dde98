"""Column expressions shared by batch and streaming jobs.

All of them are Spark SQL built-ins, so they run inside whole-stage code
generation and never leave the JVM.
"""
