"""Jobs over a folder of the project's tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``bucket_objects``, ``object_lines``, ``landed_files``, ``load_history``,
``club_stats_target``) and returns a DataFrame; jobs that write say where.
"""
