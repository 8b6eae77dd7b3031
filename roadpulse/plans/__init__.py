"""Jobs over the stored tables: each takes a session and a folder of tables.

A job reads the tables it needs, applies the operators and returns a lazy
DataFrame (jobs that write tables return what they wrote, read back).
"""
