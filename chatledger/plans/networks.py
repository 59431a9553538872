"""Graph analysis of viewers and channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.functions.text import links
from chatledger.operators import graphs
from chatledger.operators.joins import flag_matching_keys, lookup_join
from chatledger.plans.audience import UNLISTED, VIEWER
from chatledger.workspace import materialize


def spam_rings(chats: DataFrame, bans: DataFrame) -> DataFrame:
    """Find connected components of viewers, where posting the same link connects two viewers.

    Moderators and owners are excluded because posting links is part of their role.
    """
    is_trusted = F.col("isModerator").eqNullSafe(True) | F.col("isOwner").eqNullSafe(
        True
    )
    posts = (
        chats.filter(~is_trusted & F.col("body").contains("://"))
        .select(F.col(VIEWER).alias("src"), F.explode(links("body")).alias("link"))
        .distinct()
    )
    # Connecting a link's posters to one hub yields the same components as generating all pairs.
    hubs = posts.groupBy("link").agg(F.min("src").alias("dst"))
    edges = lookup_join(posts, hubs, ["link"], "inner").filter(
        F.col("src") != F.col("dst")
    )
    members = graphs.connected_components(edges).toDF(VIEWER, "ringId")
    ring_stats = (
        flag_matching_keys(members, bans, [VIEWER], "banned")
        .groupBy("ringId")
        .agg(F.count("*").alias("ringSize"), F.count_if("banned").alias("bannedInRing"))
    )
    return lookup_join(members, ring_stats, ["ringId"], "inner")


def channel_influence(migration: DataFrame) -> DataFrame:
    """Compute each channel's PageRank in the graph of viewer migration between main channels."""
    flows = migration.groupBy("fromChannelId", "toChannelId").agg(F.sum("viewers"))
    return graphs.pagerank(materialize(flows.toDF("src", "dst", "weight"))).toDF(
        "channelId", "score"
    )


def channel_communities(overlap: DataFrame, channels: DataFrame) -> DataFrame:
    """Detect channel communities by shared viewers and report modularity against an affiliation baseline."""
    edges = materialize(
        overlap.select("channelA", "channelB", "shared").toDF("src", "dst", "weight")
    )
    communities = materialize(graphs.communities(edges))
    modularity = graphs.modularity(edges, communities)
    if modularity < 0:
        # No community structure found: fall back to connected components, whose modularity is never negative.
        communities = graphs.connected_components(edges)
        modularity = graphs.modularity(edges, communities)
    communities = communities.toDF("channelId", "community")
    affiliations = communities.join(channels, "channelId", "left").select(
        "channelId", F.coalesce("affiliation", F.lit(UNLISTED))
    )
    baseline = graphs.modularity(edges, affiliations)
    return communities.withColumns(
        {"modularity": F.lit(modularity), "baselineModularity": F.lit(baseline)}
    )
