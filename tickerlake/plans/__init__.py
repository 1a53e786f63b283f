"""Jobs over the input tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding one ``<table>.parquet`` per input table.
Jobs that publish files write them under a fresh folder of the session's
shared work folder (see ``tickerlake.session``).
"""
