"""Graph jobs over the who-retweets-whom graph of the capture.

The graph's edges are (user_id -> retweeted_user_id, n): how often an
account retweeted an author, built from every complete retweet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.operators import graph as g
from tweetscope.operators.retweets import retweet_graph_edges
from tweetscope.plans.common import retweets


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retweet_graph_edges(retweets(spark, tables_dir))


def retweet_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, rank): weighted PageRank of accounts, retweeter to author."""
    ranks = g.pagerank(
        spark, edges(spark, tables_dir), src="user_id", dst="retweeted_user_id", weight="n"
    )
    return ranks.select(F.col("node").alias("user_id"), "rank")


def retweet_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, component_id, size): connected components, direction ignored."""
    comps = g.connected_components(
        spark, edges(spark, tables_dir), src="user_id", dst="retweeted_user_id"
    )
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "size"
    )


def retweet_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, community_id, size): label-propagation communities."""
    labels = g.label_propagation(
        spark, edges(spark, tables_dir), src="user_id", dst="retweeted_user_id", weight="n"
    )
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "community").select(
        F.col("node").alias("user_id"), F.col("community").alias("community_id"), "size"
    )


def retweet_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, neighbours, triangles, clustering): how tightly knit an account's surroundings are."""
    found = g.triangles(spark, edges(spark, tables_dir), src="user_id", dst="retweeted_user_id")
    return found.withColumnRenamed("node", "user_id")


def retweet_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, neighbours, core): how deep an account lies in the retweet graph."""
    found = g.core_numbers(spark, edges(spark, tables_dir), src="user_id", dst="retweeted_user_id")
    return found.withColumnRenamed("node", "user_id")
