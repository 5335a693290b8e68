"""asklens: Spark jobs for feeds of short, tagged, dated questions.

The library turns a stream of JSON question records (crawled from listing
pages, published to message topics and archived verbatim) into counts,
calendars, TF-IDF rankings and labelled topic clusters.  Every job is a
composition of DataFrame, MLlib and Structured Streaming operators; the
only Python that runs on executors is the HTML article extractor.

Subpackages:

* ``functions``  Column -> Column building blocks (record parsing, text
  cleaning, date reading).
* ``sources``    readers for the archive, the message feed, listing pages,
  the stop list and the label catalogue.
* ``operators``  DataFrame -> DataFrame operators (counts, TF-IDF, topic
  model, data-quality reports).
* ``sinks``      snapshot writers and topic publishing.
* ``streaming``  the live consumers.
* ``plans``      the named jobs, each a function of (spark, tables_dir).
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
