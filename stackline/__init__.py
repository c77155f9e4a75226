"""stackline: turn raw record files into typed, queryable Spark tables.

Sub-packages:

* ``functions`` - column expressions: stacked-record framing, number and time
  parsing, path parameters, delimited fields, words and Pig Latin.
* ``sources`` - readers: line tables, text folders, table specs.
* ``operators`` - DataFrame-to-DataFrame steps: delivery selection, spec
  projection and typing, grouping and folds, audits, sketches.
* ``plans`` - end-to-end jobs over a folder of input tables.
* ``streaming`` - the incremental (Structured Streaming) forms of the ingests.
"""
