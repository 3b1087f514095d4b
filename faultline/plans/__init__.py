"""Jobs bound to a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one ``<table>.parquet`` dataset per table. Parameters
(as_of times, windows, limits) are module constants that a caller can
override by calling the underlying operators directly.
"""
