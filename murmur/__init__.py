"""murmur: rolling post counts and sentence sentiment over a feed of short public posts.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``) function that
works the same on a stored archive and on a Structured Streaming source:

* ``murmur.sources``   -- readers for the landed feed and its side tables
* ``murmur.functions`` -- column expressions: JSON decoding, sentence rules, scoring, formats
* ``murmur.operators`` -- relational building blocks (messages, sentences, sentiment, windows, ...)
* ``murmur.plans``     -- end-to-end batch jobs over a data folder
* ``murmur.streaming`` -- the standing streaming jobs
* ``murmur.sinks``     -- console, folder and document-store writers
"""

__version__ = "0.1.0"
