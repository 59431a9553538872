"""Graph algorithms implemented as iterative joins and aggregations over an edge table.

Edges have the columns ``src``, ``dst`` and, for weighted algorithms, ``weight``. Label assignments
have the columns ``node`` and ``label``. Each step is checkpointed to the shared scratch directory, so
plans stay short and a lost executor costs at most one step. Checkpoints are deleted once superseded.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.operators.joins import lookup_join, union_by_name
from chatledger.workspace import IntermediateTables, materialize

# Number of PageRank iterations chained in one query plan between checkpoints.
_STEPS_PER_PLAN = 6
# End a Louvain level after this many iterations without improvement. Any three in a row cover every node.
_MAX_STALLED_ITERATIONS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node in its connected component.

    Uses randomised contraction (Bögeholz et al., 2020): each round rehashes the nodes and merges each into
    its lowest-hash neighbour, until no edges remain. The graph shrinks geometrically, even if it is one chain.
    """
    with IntermediateTables(edges.sparkSession) as checkpoints:
        remaining, assignments = checkpoints.store(edges.select("src", "dst")), []
        while True:
            rank = F.struct(F.xxhash64(F.lit(len(assignments)), "dst"), "dst")
            # Order by node ID in the first round, so stars centred on their smallest node collapse at once.
            representative = F.min_by("dst", rank) if assignments else F.min("dst")
            representatives = (
                _symmetrize_with_self_loops(remaining)
                .groupBy("src")
                .agg(representative)
            )
            assignments.append(checkpoints.store(representatives.toDF("node", "label")))
            cross_edges = _relabel(remaining, assignments[-1]).filter(
                F.col("src") != F.col("dst")
            )
            contracted, counts = checkpoints.store_with(
                cross_edges.distinct(), edges=F.count("*")
            )
            checkpoints.release(remaining)
            remaining = contracted
            if not counts["edges"]:
                return _relabel_by_min_node(materialize(_compose_labels(assignments)))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each node's weighted PageRank ``score``, redistributing the scores of sink nodes uniformly.

    Scores sum to 1. Stops when an iteration changes them by less than ``tolerance`` in L1 norm.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    # A zero-weight self-loop keeps each node in the aggregation and carries its previous score.
    self_loops = nodes.join(out_weights, "src", "left").select(
        "src",
        F.col("src").alias("dst"),
        F.lit(0.0).alias("share"),
        F.isnull("out").alias("sink"),
    )
    transitions = lookup_join(edges, out_weights, ["src"]).select(
        "src", "dst", (F.col("weight") / F.col("out")).alias("share")
    )
    with IntermediateTables(edges.sparkSession) as checkpoints:
        links, counts = checkpoints.store_with(
            union_by_name([transitions, self_loops]),
            all=F.count("sink"),
            sinks=F.count_if("sink"),
        )
        num_nodes = max(counts["all"], 1)
        scores = links.filter(F.col("sink").isNotNull()).select(
            "src", F.lit(1 / num_nodes).alias("score")
        )
        sink_mass, delta, previous_tables = (
            counts["sinks"] / num_nodes,
            float(counts["all"] > 0),
            [],
        )
        while delta > tolerance:
            base_score = (1 - damping + damping * sink_mass) / num_nodes
            for _ in range(_STEPS_PER_PLAN):
                scores = _propagate_scores(links, scores, damping, base_score)
            stored, totals = checkpoints.store_with(
                scores,
                all=F.sum("score"),
                sunk=F.sum(F.when(F.col("sink"), F.col("score")).otherwise(0.0)),
                movement=F.sum(F.abs(F.col("score") - F.col("previous"))),
            )
            checkpoints.release(*previous_tables)
            # Renormalise to compensate for holding the sink mass constant between checkpoints.
            scores = stored.select(
                "src", (F.col("score") / totals["all"]).alias("score")
            )
            sink_mass, delta, previous_tables = (
                totals["sunk"] / totals["all"],
                totals["movement"],
                [stored],
            )
        return materialize(scores.toDF("node", "score"))


def communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Detect connected, high-modularity communities in an undirected graph.

    Uses the Louvain method (Blondel et al., 2008): nodes move to the neighbouring community with the
    highest modularity gain, then communities become the nodes of the next level. A level ends when a
    pass over all nodes improves the measured modularity by less than ``tolerance``. The algorithm
    stops at the first level whose total improvement is below that threshold.
    """
    with IntermediateTables(edges.sparkSession) as checkpoints:
        graph, totals = checkpoints.store_with(
            _symmetrize_with_self_loops(edges), weight=F.sum("weight")
        )
        level_graph, assignments = graph, []
        while True:
            assignment, improved = _move_nodes(
                checkpoints,
                level_graph,
                totals["weight"] or 1,
                tolerance,
                len(assignments),
            )
            assignments.append(assignment)
            if not improved:
                break
            contracted = (
                _relabel(level_graph, assignment)
                .groupBy("src", "dst")
                .agg(F.sum("weight").alias("weight"))
            )
            level_graph = checkpoints.store(contracted)
        # Moves can disconnect a community. Splitting it into its components always increases modularity.
        labelled = _with_labels(graph, checkpoints.store(_compose_labels(assignments)))
        return connected_components(
            labelled.filter(F.col("srcLabel") == F.col("dstLabel"))
        )


def modularity(edges: DataFrame, assignment: DataFrame) -> float:
    """Return the weighted modularity of a community assignment on an undirected graph, or 0 if it has no edges."""
    internal_weight = F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
    degree = F.col("degree")
    modularity_df = (
        _relabel(edges, assignment)
        .select(
            F.explode(F.array("src", "dst")).alias("label"),
            "weight",
            internal_weight.alias("inside"),
        )
        .groupBy("label")
        .agg(
            F.sum("weight").cast("double").alias("degree"),
            F.sum("inside").alias("inside"),
        )
        .agg(
            F.sum("inside") / F.sum(degree)
            - F.sum(degree * degree) / F.sum(degree) ** 2
        )
    )
    return modularity_df.first()[0] or 0.0


def _propagate_scores(
    links: DataFrame, scores: DataFrame, damping: float, base_score: float
) -> DataFrame:
    # A sort-merge join reuses the scores' existing partitioning, so each iteration needs only one shuffle.
    return (
        links.join(scores.select("src", "score").hint("merge"), "src")
        .groupBy(F.col("dst").alias("src"))
        .agg(
            (base_score + damping * F.sum(F.col("share") * F.col("score"))).alias(
                "score"
            ),
            F.max(F.when(F.col("sink").isNotNull(), F.col("score"))).alias("previous"),
            F.max("sink").alias("sink"),
        )
    )


def _move_nodes(
    checkpoints: IntermediateTables,
    graph: DataFrame,
    total_weight: float,
    tolerance: float,
    level: int,
) -> tuple[DataFrame, bool]:
    """Run one Louvain level. Return the best assignment and whether it improves on singleton communities."""
    nodes = graph.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").cast("double").alias("degree")
    )
    state = nodes.withColumn("label", F.col("node"))
    modularities = []
    stored = {}
    for iteration in count():
        moves = _find_best_moves(graph, state, total_weight)
        stored[iteration], totals = checkpoints.store_with(
            moves, worth=F.sum("worth"), gain=F.sum("gain")
        )
        modularities.append((totals["worth"] or 0) / total_weight)
        best = modularities.index(max(modularities))
        checkpoints.release(
            *[stored.pop(stale) for stale in set(stored) - {best, iteration}]
        )
        converged = 2 * (totals["gain"] or 0) / total_weight < tolerance
        stalled = (
            iteration >= _MAX_STALLED_ITERATIONS
            and modularities[best]
            < max(modularities[:-_MAX_STALLED_ITERATIONS]) + tolerance
        )
        if converged or stalled:
            return (
                stored[best].select("node", "label"),
                modularities[best] >= modularities[0] + tolerance,
            )
        # Update about half the nodes per iteration; otherwise neighbours would keep swapping communities.
        can_move = (
            F.pmod(F.xxhash64("node", F.lit(level), F.lit(iteration // 2)), F.lit(2))
            == iteration % 2
        )
        state = stored[iteration].withColumn(
            "label", F.when(can_move, F.col("best")).otherwise(F.col("label"))
        )


def _find_best_moves(
    graph: DataFrame, state: DataFrame, total_weight: float
) -> DataFrame:
    """Add each node's ``best`` community and its ``gain`` over the current one, in units of edge weight.

    ``worth`` scores the current community and sums to the modularity times ``total_weight``, up to a constant.
    """
    neighbours = state.select(
        F.col("node").alias("dst"), F.col("label").alias("option")
    )
    volumes = state.groupBy(F.col("label").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    neighbour_weight = F.when(F.col("src") != F.col("dst"), F.col("weight")).otherwise(
        0
    )
    candidates = (
        lookup_join(graph, neighbours, ["dst"], "inner")
        .groupBy(F.col("src").alias("node"), "option")
        .agg(F.sum(neighbour_weight).alias("pull"))
        .join(state.select("node", "label", "degree"), "node")
    )
    is_current = F.col("option") == F.col("label")
    degree = F.col("degree")
    volume_without_node = F.col("volume") - F.when(is_current, degree).otherwise(0)
    score = F.col("pull") - degree * volume_without_node / total_weight
    return (
        lookup_join(candidates, volumes, ["option"], "inner")
        .groupBy("node", "label", "degree")
        .agg(
            F.max_by("option", F.struct(score, is_current, "option")).alias("best"),
            (F.max(score) - F.max(F.when(is_current, score))).alias("gain"),
            F.max(F.when(is_current, score)).alias("worth"),
        )
    )


def _symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, plus zero-weight self-loops on its endpoints."""
    weight = F.col("weight") if "weight" in edges.columns else F.lit(1)
    directed_edges = [
        F.struct(
            F.col(a).alias("src"),
            F.col(b).alias("dst"),
            (weight * int(a != b)).alias("weight"),
        )
        for a in ("src", "dst")
        for b in ("src", "dst")
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def _with_labels(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, assignment.toDF(endpoint, f"{endpoint}Label"), [endpoint], "inner"
        )
    return edges


def _relabel(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    labels = {"src": F.col("srcLabel"), "dst": F.col("dstLabel")}
    return _with_labels(edges, assignment).withColumns(labels).select(*edges.columns)


def _compose_labels(assignments: list[DataFrame]) -> DataFrame:
    """Resolve each node's final label, where each assignment remaps the labels of the previous one."""
    composed = assignments[-1]
    for assignment in reversed(assignments[:-1]):
        joined = lookup_join(assignment, composed.toDF("label", "final"), ["label"])
        composed = joined.select("node", F.coalesce("final", "label").alias("label"))
    return composed


def _relabel_by_min_node(assignment: DataFrame) -> DataFrame:
    min_nodes = assignment.groupBy("label").agg(F.min("node").alias("smallest"))
    return lookup_join(assignment, min_nodes, ["label"]).select(
        "node", F.col("smallest").alias("label")
    )
