"""Ready-to-run queries. Each takes a SparkSession and its input, and returns a DataFrame.

* ``data_dir`` is a directory of raw exports.
* ``source`` is either an export directory or a warehouse populated by a refresh. Given a warehouse, the query
  reads the stored silver and gold tables instead of cleaning the feeds again.
* ``warehouse`` is where a query stores its tables. Rerunning with the same warehouse resumes from its stored
  state. If omitted, a new warehouse is created in the cluster's shared directory.
"""
