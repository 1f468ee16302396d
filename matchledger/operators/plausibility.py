"""Data quality checks for schema-valid but implausible values and corrections from later loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    struct,
    when,
)

from matchledger.operators import current
from matchledger.operators.ordering import with_previous_values
from matchledger.operators.skew import MAX_GROUP_ROWS
from matchledger.schemas import (
    MATCH_KEY,
    MATCH_MEASURES,
    PLAYER_MEASURES,
    TEAM_MEASURES,
    TEAM_SEASON,
)

# Violation conditions by rule name. A match lasts at most 120 minutes, plus stoppage time.
PLAYER_VIOLATION_CONDITIONS = {
    "negative": f"least({', '.join(PLAYER_MEASURES)}) < 0",
    "shots": "shots_on_target > shots",
    "passes": "passes_completed > passes_attempted OR pass_accuracy > 100",
    "dribbles": "dribbles_completed > dribbles_attempted",
    "minutes": "match_url IS NOT NULL AND minutes_played > 135",
    "cards": "match_url IS NOT NULL AND (yellow_cards > 2 OR red_cards > 1)",
}
TEAM_VIOLATION_CONDITIONS = {
    "negative": f"least({', '.join(TEAM_MEASURES)}) < 0",
    "shots": "shots_on_target > shots",
    "possession": "possession > 100",
}

# Additive team measures: the season total should equal the sum of the per-match values.
COUNTED_MEASURES = (
    "shots",
    "shots_on_target",
    "deep_completions",
    "corners",
    "fouls",
    "offsides",
)


def find_implausible_rows(
    stats: DataFrame,
    rules: Mapping[str, str],
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per current statistics row and violated rule.

    For raw ``stats``, ``deduplicate`` selects the latest versions. Rules are evaluated first, so
    deduplication shuffles boolean flags instead of the measure columns.
    """
    flags = {
        f"_shows_{rule}": expr(f"({condition}) IS TRUE")
        for rule, condition in rules.items()
    }
    flagged = deduplicate(stats.withColumns(flags))
    failed_rules = (when(col(f"`{flag}`"), rule) for flag, rule in zip(flags, rules))
    violations = flagged.select(
        "raw_id", *TEAM_SEASON, explode(array(*failed_rules)).alias("fault")
    )
    return violations.filter("fault IS NOT NULL")


def season_totals_reconciliation(team_stats: DataFrame) -> DataFrame:
    """Reconcile each team's season totals with the sums of its match rows, where both exist.

    A positive ``gap`` suggests missing match rows; a negative one suggests a stale season total.
    Both grains are computed in a single aggregation.
    """
    comparisons = (expr(f"""struct(
                '{measure}' AS measure,
                max({measure}) FILTER (WHERE match_url IS NULL) AS season_total,
                sum({measure}) FILTER (WHERE match_url IS NOT NULL) AS match_total,
                count({measure}) FILTER (WHERE match_url IS NOT NULL) AS matches
            )""") for measure in COUNTED_MEASURES)
    return (
        team_stats.groupBy(*TEAM_SEASON)
        .agg(array(*comparisons).alias("comparisons"))
        .select(*TEAM_SEASON, inline("comparisons"))
        .withColumn("gap", col("season_total") - col("match_total"))
        .filter("gap IS NOT NULL")
    )


def match_corrections(
    raw_matches: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each version of a played match whose measures differ from the previous version.

    ``changed`` lists the columns that differ. Unchanged reloads are excluded.
    """
    versions = current.with_match_result(current.filter_played_matches(raw_matches))
    value_cols = ("id", "result", *MATCH_MEASURES)
    versions = versions.select(*MATCH_KEY, *value_cols)
    history = with_previous_values(
        versions, MATCH_KEY, ["id"], struct(*value_cols), 1, max_rows
    )
    previous = get("previous", 0)
    changed_cols = (
        when(~col(name).eqNullSafe(previous[name]), name) for name in MATCH_MEASURES
    )
    return history.select(
        col("id").alias("raw_id"),
        previous["id"].alias("replaced_id"),
        *MATCH_KEY,
        concat_ws(",", *changed_cols).alias("changed"),
        previous["result"].alias("old_result"),
        "result",
    ).filter("replaced_id IS NOT NULL AND changed != ''")
