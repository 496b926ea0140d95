"""How much of a finishing position is the driver, and how much the car.

Each position is explained as a mean, an effect of the driver and an effect of
the car (a team in one season), by least squares with a penalty on the effects.
Drivers who changed cars, and team-mates, tell the two apart.

Results are first counted by driver and car. The equations of the cars are
solved for the cars and put into those of the drivers, which conjugate
gradients then solve. Every step joins the drivers' current values with the
counts, so no matrix is built and only a few sums reach the driver program.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import kept

MAX_STEPS = 200
# The part of the starting error at which the search ends.
PRECISION = 1e-6
CAR = ["constructor_id", "race_year"]


def driver_and_car_effects(results: DataFrame, races: DataFrame) -> DataFrame:
    """The position to expect of each driver in an average car (kind
    'driver'), and of each car with an average driver (kind 'car').

    Uses current results that have a position, a driver, a team and a race
    with a season. Returns kind, id, race_year (cars only), results and
    expected_position.
    """
    entries = (
        results.where("position is not null and driver_id is not null and constructor_id is not null")
        .join(races.where("race_year is not null").select("race_id", "race_year"), "race_id")
    )
    links = kept(entries.groupBy("driver_id", *CAR).agg(F.count(F.lit(1)).alias("n"), F.sum("position").cast("double").alias("places")), "links")

    def over_cars(values: DataFrame, columns: list[str]) -> DataFrame:
        """For each driver, the weighted values of all drivers of the same cars."""
        cars = links.join(values, "driver_id").groupBy(*CAR).agg(*[F.sum(F.col("n") * F.col(c)).alias(c) for c in columns])
        sizes = links.groupBy(*CAR).agg(F.sum("n").alias("size"))
        shares = cars.join(sizes, CAR).select(*CAR, *[(F.col(c) / (F.col("size") + 1)).alias(c) for c in columns])
        return links.select("driver_id", *CAR, "n").join(shares, CAR).groupBy("driver_id").agg(*[F.sum(F.col("n") * F.col(c)).alias(f"{c}_cars") for c in columns])

    # Two right-hand sides, the positions and ones: the mean follows from both.
    cars = links.groupBy(*CAR).agg(F.sum("n").alias("size"), F.sum("places").alias("total"))
    cars = cars.select(*CAR, (F.col("total") / (F.col("size") + 1)).alias("y_car"), (F.col("size") / (F.col("size") + 1)).alias("one_car"))
    state = kept(
        links.join(cars, CAR).groupBy("driver_id").agg(
            F.sum("n").cast("double").alias("n"),
            F.sum(F.col("places") - F.col("n") * F.col("y_car")).alias("y_r"),
            F.sum(F.col("n") - F.col("n") * F.col("one_car")).alias("one_r"),
        ).select(
            "driver_id", "n",
            *[c for s in ("y", "one") for c in (F.lit(0.0).alias(f"{s}_x"), F.col(f"{s}_r"), (F.col(f"{s}_r") / (F.col("n") + 1)).alias(f"{s}_p"))],
        ),
        "effects",
    )
    weight = F.col("n") + 1
    start = error = None
    for _ in range(MAX_STEPS):
        moved = state.join(over_cars(state.select("driver_id", "y_p", "one_p"), ["y_p", "one_p"]), "driver_id")
        moved = kept(moved.select("*", *[(weight * F.col(f"{s}_p") - F.col(f"{s}_p_cars")).alias(f"{s}_q") for s in ("y", "one")]), "effects")
        sums = moved.agg(*[
            F.sum(value).alias(f"{s}_{name}")
            for s in ("y", "one")
            for name, value in (
                ("pq", F.col(f"{s}_p") * F.col(f"{s}_q")), ("rr", F.col(f"{s}_r") ** 2 / weight),
                ("rq", F.col(f"{s}_r") * F.col(f"{s}_q") / weight), ("qq", F.col(f"{s}_q") ** 2 / weight),
            )
        ]).first()
        if sums["y_pq"] is None:
            break
        columns, error = [], 0.0
        for s in ("y", "one"):
            step = sums[f"{s}_rr"] / sums[f"{s}_pq"] if sums[f"{s}_pq"] > 0 else 0.0
            left = max(sums[f"{s}_rr"] - 2 * step * sums[f"{s}_rq"] + step**2 * sums[f"{s}_qq"], 0.0)
            turn = left / sums[f"{s}_rr"] if sums[f"{s}_rr"] > 0 else 0.0
            rest = F.col(f"{s}_r") - step * F.col(f"{s}_q")
            columns += [
                (F.col(f"{s}_x") + step * F.col(f"{s}_p")).alias(f"{s}_x"), rest.alias(f"{s}_r"),
                (rest / weight + turn * F.col(f"{s}_p")).alias(f"{s}_p"),
            ]
            error += left
        state = moved.select("driver_id", "n", *columns)
        start = start or sums["y_rr"] + sums["one_rr"]
        if error <= PRECISION**2 * start:
            break
    drivers = state.select("driver_id", "n", "y_x", "one_x")
    cars = links.join(drivers.drop("n"), "driver_id").groupBy(*CAR).agg(
        F.sum("n").alias("n"),
        *[(F.sum(total - F.col("n") * F.col(f"{s}_x")) / (F.sum("n") + 1)).alias(f"{s}_x") for s, total in (("y", F.col("places")), ("one", F.col("n")))],
    )
    both = kept(
        drivers.select(F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), F.lit(None).cast("int").alias("race_year"), F.col("n").cast("long").alias("results"), "y_x", "one_x")
        .unionByName(cars.select(F.lit("car").alias("kind"), F.col("constructor_id").alias("id"), "race_year", F.col("n").cast("long").alias("results"), "y_x", "one_x")),
        "effects",
    )
    # The mean leaves no error on average.
    totals = links.agg(F.sum("places"), F.sum("n")).first()
    explained = both.agg(F.sum(F.col("results") * F.col("y_x")), F.sum(F.col("results") * F.col("one_x"))).first()
    mean = (totals[0] - explained[0]) / (totals[1] - explained[1]) if totals[1] else 0.0
    return both.select("kind", "id", "race_year", "results", (mean + F.col("y_x") - mean * F.col("one_x")).alias("expected_position"))
