"""reviewlens: ratings analytics and ALS recommendations for a business-review site on Spark.

The package is a set of functions that take and return DataFrames. The caller owns the
SparkSession; jobs read their inputs from paths given as arguments and write under the
output folder named by the session (see ``reviewlens.config``).

Subpackages:

* ``sources``   - reading and writing tables, JSON-lines ingest, model storage.
* ``functions`` - column expressions (lenient date parsing, split hashes, geometry, vectors).
* ``operators`` - DataFrame operators (row numbering, ratings joins, insights, training,
  blocked top-k scoring, recommendation answering, upserts).
* ``plans``     - whole jobs over a folder of source tables.
* ``streaming`` - Structured Streaming versions of the ingest and running counts.
"""
