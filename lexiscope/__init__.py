"""lexiscope: lexicon sentiment, text features and kernel classifiers for short posts on Spark.

The package is a set of functions from DataFrames to DataFrames (usable with
``DataFrame.transform``) plus Spark ML stages.  Word lists, thresholds and
seeds are arguments; nothing corpus-sized is collected to the driver.

Layout
------
sources     explicit-schema readers for the post, label, export and word-list tables
functions   column expressions: text cleaning, tokenising, label rules, hashing
operators   relational building blocks: current posts, tokens, scores, TF-IDF, metrics
models      random Fourier features and one-versus-one linear SVMs (kernel approximation)
plans       end-to-end jobs that read a table folder and return a result DataFrame
streaming   Structured Streaming jobs that keep per-post state up to date
sql         DuckDB statements that state what a job returns, used by the tests
"""

__version__ = "0.1.0"
