"""visitstar: a Spark-native toolkit for a visitor-arrivals star-schema warehouse.

The package reads the raw arrival extracts and their side files, cleans and types
them, builds one fact table and six dimensions with stable keys, checks each
table before it is written, and answers reports over the result.  Everything is
expressed with the public DataFrame / SQL API so that Catalyst plans the work.

Layout:

* ``sources``   readers, writers, the declared schemas and the table catalog
* ``functions`` column expressions (day numbers, calendar parts, labels, bands)
* ``operators`` generic DataFrame -> DataFrame building blocks
* ``plans``     the warehouse model, its load jobs, reports and audits
* ``streaming`` Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
