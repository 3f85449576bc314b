"""marquee: ratings analytics on Spark.

Cleans and profiles user-item rating data, builds user features, segments users,
recommends films (truncated SVD, item neighbours, cold-start lists), labels and
classifies tag sentiment, forecasts genre popularity and reports outliers and
informative features.  Every operator is a function from DataFrames to
DataFrames; models are small tables or MLlib models.
"""

__version__ = "0.1.0"
