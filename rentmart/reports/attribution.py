"""Markov chain attribution of conversions to acquisition channels, based on removal effects.

A journey is a user's sessions up to and including one with a confirmed booking, or up to their last session.
Journeys are aggregated into transition counts between channels. The sparse transition matrix stays in a DataFrame
and the chain is solved with joins, so there is no limit on the number of channels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rentmart.functions.numbers import ratio
from rentmart.models.access import open_models
from rentmart.operators.asof import forward_fill
from rentmart.operators.joins import lookup_join
from rentmart.sources.scratch import IterationCheckpoint, materialize

# The chain has converged once the unabsorbed probability mass from every origin is at most this value.
CONVERGENCE_TOLERANCE = 1e-14


def count_transitions(sessions: DataFrame) -> DataFrame:
    """Count the transitions from each ``origin`` (null at the start of a journey) to each ``channel``.

    ``nr_converting`` counts those that end in a booking; ``nr_first_touch`` those that start a converting journey.
    """
    touchpoints = sessions.filter("user_id IS NOT NULL").selectExpr(
        "user_id",
        "tsp_started",
        "session_id",
        "struct(coalesce(channel_name, 'unknown') AS channel, has_valid_booking_flag = 1 AS converts) AS touch",
    )
    transitions = forward_fill(
        touchpoints, "user_id", ["tsp_started", "session_id"], "touch", "previous"
    ).selectExpr(
        "user_id",
        "if(previous.converts, null, previous.channel) AS origin",
        "touch.*",
        "struct(tsp_started, session_id) AS position",
    )
    per_user = transitions.groupBy("user_id", "origin", "channel").agg(
        expr("count(*) AS nr_steps"),
        expr("count_if(converts) AS nr_converting"),
        expr("max(position) AS last_taken"),
        expr("max(if(converts, position, null)) AS last_converted"),
    )
    # All of a user's journeys convert, except one that starts after their last conversion.
    all_converted = "last_taken <= max(last_converted) OVER (PARTITION BY user_id)"
    return (
        per_user.selectExpr(
            "*",
            f"if(origin IS NULL, nr_steps - if({all_converted}, 0, 1), 0) AS nr_first_touch",
        )
        .groupBy("origin", "channel")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("nr_steps", "nr_converting", "nr_first_touch")
            )
        )
    )


def compute_expected_visits(transitions: DataFrame) -> DataFrame:
    """Compute the expected number of future ``visits`` to each ``channel`` from each ``origin``.

    This is ``Q + Q^2 + ...``, where ``Q`` holds the transition probabilities (``chance``). Each iteration squares the
    highest power, doubling the number of terms summed. The series converges because every journey ends.
    """
    checkpoint = IterationCheckpoint(
        transitions.selectExpr("origin", "channel", "chance", "chance AS visits")
    )
    while (
        not checkpoint.rows.groupBy("origin")
        .agg(F.sum("chance").alias("left"))
        .filter(f"left > {CONVERGENCE_TOLERANCE}")
        .isEmpty()
    ):
        left_matrix = checkpoint.rows.filter("chance > 0").selectExpr(
            "origin", "channel AS via", "chance AS weight"
        )
        products = left_matrix.join(
            checkpoint.rows.withColumnRenamed("origin", "via"), "via"
        ).selectExpr(
            "origin",
            "channel",
            "weight * chance AS chance",
            "weight * visits AS visits",
        )
        terms = products.unionByName(
            checkpoint.rows.withColumn("chance", lit(0.0))
        ).groupBy("origin", "channel")
        checkpoint.advance(
            terms.agg(F.sum("chance").alias("chance"), F.sum("visits").alias("visits"))
        )
    return checkpoint.rows.drop("chance")


def compute_channel_attribution(sessions: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and attributed conversions; both are null if no journey converts.

    The conversions lost by removing a channel equal the number of journeys that reach it times the probability of
    converting from it. That number is its total visits divided by the expected visits per journey that reaches it,
    so the chain is solved only once for all channels.
    """
    transitions = materialize(count_transitions(sessions))
    count_columns = ("nr_steps", "nr_converting", "nr_first_touch")
    channel_totals = materialize(
        transitions.groupBy("channel").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
    )
    outgoing = lookup_join(
        transitions,
        channel_totals.selectExpr("channel AS origin", "nr_steps AS nr_leaving"),
        "origin",
        "inner",
    )
    visits = compute_expected_visits(
        outgoing.withColumn("chance", ratio("nr_steps", "nr_leaving"))
    ).unionByName(
        channel_totals.selectExpr("channel AS origin", "channel", "1D AS visits")
    )
    journey_count_expr = (
        "max(if(channel = origin, nr_steps, 0)) / sum(if(channel = origin, visits, 0))"
    )
    lost_conversions = materialize(
        lookup_join(visits, channel_totals, "channel", "inner")
        .groupBy("origin")
        .agg(
            expr(
                f"{journey_count_expr} * sum(visits * nr_converting / nr_steps) AS nr_lost"
            ),
            expr(
                "max(if(channel = origin, nr_first_touch, 0)) AS first_touch_conversions"
            ),
        )
    )
    grand_totals = expr(
        "struct(sum(first_touch_conversions) AS nr_converted, sum(nr_lost) AS nr_lost)"
    )
    return lost_conversions.withColumn(
        "overall", lost_conversions.agg(grand_totals).scalar()
    ).select(
        col("origin").alias("channel_name"),
        ratio("nr_lost", "overall.nr_converted").alias("removal_effect"),
        (col("overall.nr_converted") * ratio("nr_lost", "overall.nr_lost")).alias(
            "attributed_conversions"
        ),
        "first_touch_conversions",
    )


def channel_removal_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report conversions per channel under both removal-effect and first-touch attribution."""
    return compute_channel_attribution(open_models(spark, folder)["fct_sessions"])
