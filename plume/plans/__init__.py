"""Named jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the Parquet tables (``tweets``, ``tweet_events``,
``authors``, ``trend_payloads``, ``stream_rules``, ``places``,
``lemma_bases``, ``lemma_exceptions``, ``polarity_lexicon``).  Jobs
that write files put them under the session's shared work folder.
"""
