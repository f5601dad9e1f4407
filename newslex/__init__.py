"""Spark-native text analytics for line-oriented news corpora.

The package turns raw text lines (headline feeds, article paragraphs, earlier
index exports and dictionary files) into DataFrames, segments Chinese text
against user word lists, and builds ranked word counts, inverted indexes and
corpus reports as ordinary Spark plans.

Sub-packages:

* ``sources``   - readers for line tables, news layouts, word lists, postings,
                  and the text sinks that export results.
* ``functions`` - column expressions and the small per-text segmentation
                  helpers used inside Arrow-batched UDFs.
* ``operators`` - DataFrame-in, DataFrame-out building blocks (tokenizers,
                  counts, indexes, rankings).
* ``plans``     - end-to-end jobs: each takes a SparkSession and a data
                  folder and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
