"""plume: a Spark-native engine for analysing short social posts.

Posts are ingested from CSV and newline-delimited JSON, filtered by
trending topic, cleaned, tokenized and lemmatized, labelled with a
polarity lexicon, and used to train and apply a TF-IDF Naive Bayes
sentiment model, in batch and on Structured Streaming.  Every step is
expressed with built-in Spark SQL, DataFrame and MLlib operators so that
Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
