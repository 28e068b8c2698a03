"""Reference SQL (DuckDB) for the graph jobs that have an exact answer."""

from __future__ import annotations

from tweetscope.plans.retweets_sql import RETWEETS_SQL

# Connected components by reachability: each node's component is the
# smallest node it can reach, direction ignored.
RETWEET_GRAPH_COMPONENTS_SQL = f"""WITH RECURSIVE {RETWEETS_SQL},
e AS (SELECT DISTINCT user_id AS a, retweeted_user_id AS b FROM retweets),
adj AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT DISTINCT a AS node FROM adj),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT adj.b, reach.other FROM reach JOIN adj ON reach.node = adj.a
),
comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)
SELECT node AS user_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM comp"""
