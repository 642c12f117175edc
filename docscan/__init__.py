"""docscan: turn large collections of scanned documents into searchable tables with Spark.

The library is a set of ``DataFrame -> DataFrame`` operators that chain with
``DataFrame.transform``, grouped by what they work on:

* ``docscan.functions``  column expressions (tokens, names, base64, box arithmetic)
* ``docscan.operators``  keywords, search, pages, layout, regions, events, recognition
* ``docscan.sources``    readers and writers (CSV, TSV, JSON lines, image files, bulk files)
* ``docscan.streaming``  page announcements and recognition output as Structured Streams
* ``docscan.plans``      end-to-end jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
