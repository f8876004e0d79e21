"""What an opening adds to White's score beyond the strengths of the players who choose it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightline.operators.openings import RESULTS, distinct_games, has_opening, opening_code, white_score
from knightline.session import step_side, written_copy

# Steps after which a fit that has not settled is given up with an error.
MOST_STEPS = 500

UNKNOWN = ["Rating_Type", "is_player", "name"]


def _per_side(opening: Column, white: Column, black: Column) -> Column:
    """One row for the opening of a line, one for White and one for Black."""
    return F.inline(F.array(opening, white, black))


def opening_effect_on_score(games: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """``Rating_Type, opening, games, white_score, adjusted_score``.

    White's score is explained by a value of the opening plus White's strength less
    Black's. Per pool, the values with the smallest sum of squared errors plus squared
    strengths are found; ``adjusted_score`` is the opening's value, the score White can
    expect between equal players, and ``white_score`` the plain mean. Identical stored
    rows count once, games of a player against the same name not at all.

    The fit is a least-squares problem with one unknown per opening and player, solved by
    conjugate gradients: every step joins the games, counted per opening and pair of
    players, with the current direction and adds up per unknown. Openings and players are
    numbered first, so that the steps carry no names. The fit ends when the
    remaining error is below ``tolerance``, and fails after ``MOST_STEPS`` steps.
    """
    used = distinct_games(games).where(has_opening() & F.col("Result").isin(*RESULTS) & (F.col("White_Player") != F.col("Black_Player")))
    pairs = ["Rating_Type", opening_code().alias("opening"), F.col("White_Player").alias("white"), F.col("Black_Player").alias("black")]
    lines = written_copy(used.groupBy(*pairs).agg(F.count(F.lit(1)).alias("n"), F.sum(white_score()).alias("score")), "opening-results")
    score, n = F.col("score"), F.col("n")

    def side(name: str, sign: int) -> Column:
        return F.struct(F.lit(name != "opening").alias("is_player"), F.col(name).alias("name"), (sign * score).alias("rest"), n.alias("weight"))

    sums = lines.select("Rating_Type", _per_side(side("opening", 1), side("white", 1), side("black", -1))).groupBy(*UNKNOWN)
    # An unknown weighs as much as it has games, a player one more, which holds the strength near zero.
    weight = (F.sum("weight") + F.col("is_player").cast("int")).alias("weight")
    unknowns = written_copy(sums.agg(F.sum("rest").alias("rest"), weight).withColumn("id", F.monotonically_increasing_id()), "opening-unknowns")
    counts = {r["is_player"]: r["count"] for r in unknowns.groupBy("is_player").count().collect()}
    sides, numbered = {"opening": False, "white": True, "black": True}, lines
    for name, kind in sides.items():
        ids = unknowns.where(F.col("is_player") == kind).select("Rating_Type", F.col("name").alias(name), F.col("id").alias(f"{name}_id"))
        numbered = numbered.join(ids, ["Rating_Type", name])
    numbered = written_copy(numbered.select("n", *(F.col(f"{name}_id").alias(name) for name in sides)), "opening-lines")
    state = unknowns.select("id", "is_player", "weight", F.lit(0.0).alias("x"), "rest", (F.col("rest") / F.col("weight")).alias("step"))
    for _ in range(MOST_STEPS):
        moved = numbered
        for name, kind in sides.items():
            steps = state.where(F.col("is_player") == kind).select(F.col("id").alias(name), F.col("step").alias(f"{name}_step"))
            moved = moved.join(step_side(steps, counts.get(kind, 0)), name)
        change = n * (F.col("opening_step") + F.col("white_step") - F.col("black_step"))
        parts = (F.struct(F.col(name).alias("id"), (-change if name == "black" else change).alias("value")) for name in sides)
        changes = moved.select(_per_side(*parts)).groupBy("id").agg(F.sum("value").alias("value"))
        held = F.col("value") + F.when(F.col("is_player"), F.col("step")).otherwise(0.0)
        state = written_copy(state.hint("merge").join(changes, "id").withColumn("value", held), "opening-fit")
        rest, value, weight = F.col("rest"), F.col("value"), F.col("weight")
        sums = state.agg(
            F.sum(rest * rest / weight), F.sum(rest * value / weight), F.sum(value * value / weight), F.sum(F.col("step") * value)
        ).first()
        if not sums[3]:
            break
        along = sums[0] / sums[3]
        after = max(sums[0] - 2 * along * sums[1] + along * along * sums[2], 0.0)
        new_rest = rest - along * value
        state = state.select(
            "id",
            "is_player",
            "weight",
            (F.col("x") + along * F.col("step")).alias("x"),
            new_rest.alias("rest"),
            (new_rest / weight + after / sums[0] * F.col("step")).alias("step"),
        )
        if math.sqrt(after) < tolerance:
            break
    else:
        raise ArithmeticError(f"the opening values did not settle in {MOST_STEPS} steps")
    plain = lines.groupBy("Rating_Type", "opening").agg(F.sum("n").alias("games"), (F.sum("score") / F.sum("n")).alias("white_score"))
    fitted = state.where("not is_player").join(unknowns.select("id", "Rating_Type", F.col("name").alias("opening")), "id")
    fitted = fitted.select("Rating_Type", "opening", F.col("x").alias("adjusted_score"))
    return plain.join(fitted, ["Rating_Type", "opening"]).select("Rating_Type", "opening", "games", "white_score", "adjusted_score")
