"""Graph-based team ratings computed from matches across all competitions.

Clubs that play in several competitions connect them, so these graphs grow with the data. Each
iteration is a Spark job that solves blocks of clubs locally and passes messages between blocks.
Only a few aggregates per iteration are collected to the driver to control the solver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr, when

from matchledger.functions.football import LOSS, goal_difference
from matchledger.operators.block_graph import Block, BlockGraph
from matchledger.operators.components import connected_components
from matchledger.operators.current import get_team_names
from matchledger.operators.sides import explode_match_sides
from matchledger.operators.skew import MAX_GROUP_ROWS, lookup
from matchledger.schemas import LEAGUE_SEASON
from matchledger.session import checkpoint, checkpoint_with_metrics

AVERAGE_RATING = 100
RATING_TOLERANCE = 5e-4

DAMPING = 0.85
SCORE_TOLERANCE = 2e-6

_MAX_ITERATIONS = 2_000
_ANDERSON_HISTORY_SIZE = 4

# A block's local solver stops at this relative tolerance or after this many iterations.
_BLOCK_TOLERANCE = 1e-10
_MAX_BLOCK_STEPS = 1_000


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver fails to converge. No approximate result is returned."""


def schedule_adjusted_ratings(
    matches: DataFrame, max_edges: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Rate teams per season label from goal margins, adjusted for opponents and home advantage.

    Strengths are a ridge regression fit: they minimise the squared error of the margins, net of the
    season's mean home margin, plus the squared strengths. The rating is 100 plus the strength.
    """
    is_home = col("is_home")
    pairings = checkpoint(
        explode_match_sides(matches.dropna(subset="away_goals"))
        .groupBy("season", "team", "opponent")
        .agg(
            F.min("competition_id").alias("competition_id"),
            count("*").alias("meetings"),
            F.sum(goal_difference()).alias("margin"),
            count_if(is_home).alias("hosted"),
            F.sum(when(is_home, goal_difference())).alias("home_margin"),
        )
    )
    home_advantage = (F.sum("home_margin") / F.sum("hosted")).alias("advantage")
    team_totals = pairings.groupBy("season", "team").agg(
        F.min("competition_id").alias("competition_id"),
        count("*").alias("degree"),
        *(F.sum(column).alias(column) for column in ("meetings", "margin", "hosted")),
    )
    nodes = lookup(
        team_totals, pairings.groupBy("season").agg(home_advantage), ["season"]
    ).selectExpr(
        "*",
        "(season, team) AS key",
        "margin - advantage * (2 * hosted - meetings) AS net_margin",
    )
    edges = pairings.selectExpr(
        "(season, team) AS source",
        "(season, opponent AS team) AS target",
        "meetings AS weight",
    )
    with BlockGraph(nodes, edges, ["season"], "competition_id", max_edges) as graph:
        strengths = _solve_strengths(graph)
    return graph.nodes.join(strengths, "node").select(
        "season",
        "team",
        col("meetings").alias("matches"),
        (AVERAGE_RATING + col("strength")).alias("rating"),
    )


def _solve_strengths(graph: BlockGraph) -> DataFrame:
    """Solve ``(1 + meetings) * strength - opponents' strengths = net_margin`` for all clubs.

    Uses the conjugate gradient variant of Chronopoulos and Gear (1989), which needs one job per
    iteration, with a block Jacobi preconditioner. The largest absolute residual bounds the error in
    every strength, so the result is guaranteed to be within tolerance.
    """
    solver_columns = ("strength", "direction", "effect", "guess", "inner_effect")
    state = graph.nodes.selectExpr(
        "node",
        "block",
        "1D + meetings AS diagonal",
        "net_margin AS residual",
        *(f"0D AS {name}" for name in solver_columns),
    )
    residual = col("residual")
    correction = col("guess")
    correction_matvec = col("inner_effect") - col("received")
    rho = alpha = float("inf")
    for _ in range(_MAX_ITERATIONS):
        state, metrics = checkpoint_with_metrics(
            graph.send(graph.settle(state, _solve_block_strengths), correction),
            worst=F.max(F.abs(residual)),
            size=F.sum(correction * residual),
            curvature=F.sum(correction * correction_matvec),
        )
        if (metrics["worst"] or 0) <= RATING_TOLERANCE:
            return state.select("node", "strength")
        beta, rho = metrics["size"] / rho, metrics["size"]
        alpha = rho / (metrics["curvature"] - beta * rho / alpha)
        direction = correction + beta * col("direction")
        direction_matvec = correction_matvec + beta * col("effect")
        updates = {
            "direction": direction,
            "effect": direction_matvec,
            "strength": col("strength") + alpha * direction,
            "residual": residual - alpha * direction_matvec,
        }
        state = state.withColumns(updates).drop("received")
    raise ConvergenceError(f"ratings still move after {_MAX_ITERATIONS} passes")


def _solve_block_strengths(block: Block) -> dict[str, np.ndarray]:
    """Solve for the strength correction that zeroes this block's residuals with other blocks fixed."""
    diagonal = block["diagonal"]
    residual = block["residual"]
    correction = np.zeros(len(residual))
    direction = residual / diagonal
    rho = initial_rho = residual @ direction
    for _ in range(_MAX_BLOCK_STEPS):
        if rho <= _BLOCK_TOLERANCE**2 * initial_rho:
            break
        direction_matvec = diagonal * direction - block.send(direction)
        alpha = rho / (direction @ direction_matvec)
        correction = correction + alpha * direction
        residual = residual - alpha * direction_matvec
        rho, previous_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / previous_rho * direction
    return {
        "guess": correction,
        "inner_effect": diagonal * correction - block.send(correction),
    }


def win_graph_pagerank(
    matches: DataFrame, max_edges: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute PageRank over all clubs with edges from loser to winner, normalised to mean 1.

    Unbeaten clubs are dangling nodes whose scores are redistributed uniformly. This scales all
    scores proportionally, so it is applied once as a final normalisation.
    """
    pairings = checkpoint(
        explode_match_sides(matches)
        .groupBy("team", "opponent")
        .agg(
            F.min("competition_id").alias("competition_id"),
            F.sum("win").alias("wins"),
            count_if(col("result") == LOSS).alias("losses"),
        )
    )
    nodes = pairings.groupBy(col("team").alias("key")).agg(
        F.min("competition_id").alias("competition_id"),
        count("*").alias("degree"),
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
    )
    edges = pairings.filter("losses > 0").selectExpr(
        "team AS source", "opponent AS target", "losses AS weight"
    )
    with BlockGraph(nodes, edges, [], "competition_id", max_edges) as graph:
        scores = _solve_pagerank(graph)
    return graph.nodes.join(scores, "node").select(
        col("key").alias("team"), "wins", "score"
    )


def _solve_pagerank(graph: BlockGraph) -> DataFrame:
    """Solve each block given its ``inflow`` from other blocks, repeating until the inflow converges.

    Uses Anderson acceleration (Anderson, 1965): the next inflow is the weighted combination of
    recent iterates that minimises the combined residual.
    """
    lags = range(_ANDERSON_HISTORY_SIZE)
    iterates = ["received", *(f"received_{lag}" for lag in lags)]
    residuals = ["(received - inflow)", *(f"error_{lag}" for lag in lags)]
    history_updates = dict(
        [*zip(iterates[1:], iterates), *zip(residuals[1:], residuals)]
    )
    inner_products = ", ".join(
        f"sum({left} * {right} / score)" for left in residuals for right in residuals
    )
    state = graph.nodes.selectExpr(
        "node",
        "block",
        "1 / greatest(losses, 1) AS per_loss",
        "1D AS score",
        *(f"0D AS {name}" for name in ("inflow", *history_updates)),
    )
    score = col("score")
    for iteration in range(1, _MAX_ITERATIONS + 1):
        state, metrics = checkpoint_with_metrics(
            graph.send(
                graph.settle(state, _solve_block_pagerank), score * col("per_loss")
            ),
            change=F.max(F.abs(col("received") - col("inflow")) / score),
            mean=avg(score),
            products=expr(f"array({inner_products})"),
        )
        if (metrics["change"] or 0) <= SCORE_TOLERANCE:
            return state.select(
                "node", (score / (metrics["mean"] or 1.0)).alias("score")
            )
        gram = np.reshape(metrics["products"], (len(residuals), -1))[
            :iteration, :iteration
        ]
        weights = np.linalg.solve(
            gram * (1 + 1e-9 * np.eye(len(gram))), np.ones(len(gram))
        )
        terms = (
            f"{weight:.17e} * {name}"
            for weight, name in zip(weights / weights.sum(), iterates)
        )
        state = state.selectExpr(
            "node",
            "block",
            "per_loss",
            "score",
            f"greatest({' + '.join(terms)}, 0) AS inflow",
            *(f"{value} AS {name}" for name, value in history_updates.items()),
        )
    raise ConvergenceError(f"scores still move after {_MAX_ITERATIONS} passes")


def _solve_block_pagerank(block: Block) -> dict[str, np.ndarray]:
    score = block["score"]
    per_loss = block["per_loss"]
    inflow = block["inflow"]
    for _ in range(_MAX_BLOCK_STEPS):
        score, previous_score = (
            1 - DAMPING + DAMPING * (inflow + block.send(score * per_loss)),
            score,
        )
        if np.abs(1 - previous_score / score).max() <= _BLOCK_TOLERANCE:
            break
    return {"score": score}


def connected_team_components(matches: DataFrame) -> DataFrame:
    """Find the connected components (pools) of each season's match graph, labelled by minimum team name.

    Ratings are only comparable within a component.
    """
    edges = matches.selectExpr(
        "(season, home_team AS team) AS a", "(season, away_team AS team) AS b"
    )
    labels = connected_components(edges).selectExpr("node.*", "component.team AS label")
    labelled_teams = lookup(
        get_team_names(matches, LEAGUE_SEASON), labels, ["season", "team"]
    )
    component_stats = labelled_teams.groupBy("season", "label").agg(
        F.min("team").alias("pool"),
        count_distinct("team").alias("pool_size"),
        count_distinct("competition_id").alias("pool_competitions"),
    )
    return lookup(labels, component_stats, ["season", "label"]).drop("label")
