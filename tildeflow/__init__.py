"""tildeflow: a Spark-native engine for releases of delimited drug-listing data.

A release of a drug-product listing arrives as an archive, as loose ``~``-delimited
files, or as field-level extracts.  tildeflow turns every form into the same three
layers:

* raw lines with lineage (one row per non-blank line, with file name, hash, role,
  run time and line number),
* conformed tables of products, patents and exclusivities (typed, cleaned,
  keyed, with a deterministic product identifier), and
* an enriched view joining each marketed product to its patents and
  exclusivities within its release,

plus reports, incremental histories and streaming ingestion built on the same
column expressions.  All work is expressed with DataFrame operations and
built-in Spark expressions; Python runs only to open ZIP archives on executors.
"""

__version__ = "0.1.0"
