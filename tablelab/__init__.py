"""tablelab: analytics over films, link graphs, n-grams, chart inputs and training sets, as Spark jobs.

Every public function takes and returns DataFrames (or writes Parquet/CSV through Spark);
nothing pulls whole tables through the driver.  The subpackages are:

* ``sources``   - readers and writers (typed CSV/TSV, sharded text, packed binary records,
                  saved JSON result pages, clustered Parquet, published catalog tables)
* ``functions`` - column expressions (number parsing, flags, scales, bins, tokens, hashing)
* ``operators`` - relational reports, search, graph measures, sketches and machine learning
* ``plans``     - ready-made queries over the project's tables, each a function of
                  ``(spark, tables_dir)``, with reference SQL where the result is exact
* ``streaming`` - incremental versions of the graph, n-gram and ingest jobs
"""

__version__ = "0.1.0"
