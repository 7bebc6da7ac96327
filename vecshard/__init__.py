"""vecshard: prepare large embedding exports for a distributed vector index on Spark.

The package reads tab-separated embedding export lines, validates them, keeps one
current vector per item, numbers items densely, reduces vectors with PCA, clusters
them with k-means and writes an id dictionary, a centroid table and one shard per
cluster. Build requests and completions travel as rows of a signal table that can
be read as a batch or as a stream.

Modules:

- ``functions``: column expressions (line validation, vector text, distances).
- ``sources``: readers and writers (text folders, tables, shards, dictionaries).
- ``operators``: DataFrame-to-DataFrame steps (ids, assignment, k-means, PCA, signals).
- ``plans``: whole jobs built from the operators (index builds, audits, updates).
- ``streaming``: Structured Streaming versions of the jobs that follow landing data.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
