"""reelnet: network and text analytics over a categorised document corpus, on Spark.

The library builds a film corpus from catalogue rows and fetched wiki pages, cleans it,
derives person and film co-appearance networks, answers neighbourhood and filter queries
on an exported node/edge network, measures centrality and communities, scores vocabulary
and sentiment, and relates those features to outcomes such as ratings or box office.

Every operator is a plain function from DataFrames to DataFrames.  ``reelnet.plans``
holds one job per named query; each reads its input tables from a folder of Parquet
files and returns a DataFrame.
"""

__version__ = "0.1.0"
