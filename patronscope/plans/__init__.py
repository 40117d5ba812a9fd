"""Query jobs: each public function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding one parquet dataset per input table.
"""
