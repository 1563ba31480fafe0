"""Jobs: each reads landed feeds under a root folder, composes operators and returns a DataFrame.

Jobs that store tables write them under a warehouse folder; the functions taking
``(spark, root)`` create a fresh warehouse below the session's shared checkpoint folder.
"""
