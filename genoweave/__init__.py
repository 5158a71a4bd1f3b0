"""genoweave: a genome-annotation warehouse built on Spark DataFrames.

The package loads ontology, genome, annotation and pathway data into
DataFrames, cleans and resolves it, and computes the derived tables and
exports that a model-organism database serves.  Every job is a plain
function from DataFrames (or a data folder) to a DataFrame, so Catalyst
plans the whole chain and the work scales with the cluster.

Layout:

* ``sources``   readers that turn stored tables and raw text lines into typed DataFrames
* ``functions`` small column expressions shared by many operators
* ``operators`` the data work: views, cleaning rules, closures, pathways, sequences
* ``plans``     multi-step jobs: view refresh, build stages, exports
* ``streaming`` the incremental (Structured Streaming) annotation loader
* ``queries``   one callable per named job, taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
