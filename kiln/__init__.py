"""kiln: Spark-native jobs for text, graph, social, network, census, market and stream analytics.

Every public function is a plain DataFrame transformation (or a job that reads
and writes paths) built on the DataFrame, SQL and Structured Streaming APIs.

Layout:
    sources    readers and writers for text, delimited, framed-JSON and binary inputs
    functions  column-level building blocks (tokenisers, parsers, tier rules)
    operators  DataFrame -> DataFrame operators grouped by subject
    plans      end-to-end jobs over a folder of tables, one function per query
    streaming  Structured Streaming versions of the counting, numbering and join jobs
"""

__version__ = "0.1.0"
