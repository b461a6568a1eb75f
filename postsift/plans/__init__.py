"""Query plans over a landing folder: each public function takes
``(spark, data_dir)`` and returns a DataFrame (jobs also write tables)."""
