"""Pre-race models: will an entry score points, and where will it finish.

Features use only what is known before the start: grid slot, qualifying
position and pace, and the form of driver and team in the previous season
(scoring rate, mean finish, lap pace). Form is aggregated per driver or team
and season and joined back, so no per-driver window ever sorts a whole
career in one task. Models are Spark ML pipelines trained on seasons before
a cut-off year and applied to the seasons from it. Training reads its rows
several times, so the features are computed once and kept for it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import kept
from .laps import best_qualifying_times, timed_laps

BACK_OF_GRID = 30


def _previous_season(stats: DataFrame, key: str, prefix: str) -> DataFrame:
    """Shift per-season stats so that season s carries season s-1's."""
    cols = [c for c in stats.columns if c not in (key, "race_year")]
    return stats.select(
        key, (F.col("race_year") + 1).alias("race_year"), *[F.col(c).alias(f"{prefix}_{c}") for c in cols]
    )


def entry_features(results: DataFrame, qualifying: DataFrame, races: DataFrame, laps: DataFrame | None = None) -> DataFrame:
    """One row per current result with a known race: pre-race features, the
    season, and the outcome columns (points, position) for training."""
    r = results.join(races.select("race_id", "race_year", "circuit_id"), "race_id")
    q = best_qualifying_times(qualifying).join(
        qualifying.select("qualify_id", F.col("position").alias("qualifying_position")), "qualify_id"
    )
    pole = q.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    q = q.join(pole, "race_id", "left").select(
        "race_id", "driver_id", "qualifying_position", (F.col("best_ms") / F.col("pole_ms")).alias("quali_gap")
    )
    q = q.groupBy("race_id", "driver_id").agg(F.min("qualifying_position").alias("qualifying_position"), F.min("quali_gap").alias("quali_gap"))
    r = r.join(q, ["race_id", "driver_id"], "left")

    def form(key: str) -> DataFrame:
        return r.groupBy(key, "race_year").agg(
            F.avg((F.col("points") > 0).cast("double")).alias("score_rate"),
            F.avg(F.coalesce(F.col("position"), F.lit(BACK_OF_GRID)).cast("double")).alias("mean_finish"),
        )

    r = r.join(_previous_season(form("driver_id"), "driver_id", "driver"), ["driver_id", "race_year"], "left")
    r = r.join(_previous_season(form("constructor_id"), "constructor_id", "team"), ["constructor_id", "race_year"], "left")
    if laps is not None:
        t = timed_laps(laps).where(F.col("lap_ms").isNotNull())
        per_car = t.groupBy("race_id", "driver_id").agg(F.percentile(F.col("lap_ms"), F.lit(0.5)).alias("car_ms"))
        per_race = t.groupBy("race_id").agg(F.percentile(F.col("lap_ms"), F.lit(0.5)).alias("race_ms"))
        pace = per_car.join(per_race, "race_id").join(races.select("race_id", "race_year"), "race_id")
        pace = pace.groupBy("driver_id", "race_year").agg(F.avg(F.col("car_ms") / F.col("race_ms")).alias("pace"))
        r = r.join(_previous_season(pace, "driver_id", "driver"), ["driver_id", "race_year"], "left")
    else:
        r = r.withColumn("driver_pace", F.lit(None).cast("double"))
    return r.select(
        "result_id", "race_id", "driver_id", "race_year", "points", "position", "grid",
        F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.lit(BACK_OF_GRID)).cast("double").alias("start_slot"),
        F.coalesce(F.col("qualifying_position"), F.col("grid"), F.lit(BACK_OF_GRID)).cast("double").alias("quali_slot"),
        F.coalesce(F.col("quali_gap"), F.lit(1.05)).alias("quali_gap"),
        F.coalesce(F.col("driver_score_rate"), F.lit(0.0)).alias("driver_score_rate"),
        F.coalesce(F.col("driver_mean_finish"), F.lit(float(BACK_OF_GRID))).alias("driver_mean_finish"),
        F.coalesce(F.col("team_score_rate"), F.lit(0.0)).alias("team_score_rate"),
        F.coalesce(F.col("team_mean_finish"), F.lit(float(BACK_OF_GRID))).alias("team_mean_finish"),
        F.coalesce(F.col("driver_pace"), F.lit(1.0)).alias("driver_pace"),
    )


FEATURES = [
    "start_slot", "quali_slot", "quali_gap", "driver_score_rate", "driver_mean_finish",
    "team_score_rate", "team_mean_finish", "driver_pace",
]


def points_finish_model(features: DataFrame, cutoff_year: int = 2020) -> DataFrame:
    """Train a logistic regression on labeled entries before ``cutoff_year``
    and score every labeled entry from it: (result_id, probability)."""
    features = kept(features, "entry_features")
    labeled = features.where(F.col("points").isNotNull()).withColumn("label", (F.col("points") > 0).cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(labeled.where(F.col("race_year") < cutoff_year))
    scored = model.transform(labeled.where(F.col("race_year") >= cutoff_year))
    return scored.select("result_id", vector_to_array("probability")[1].alias("probability"))


def finish_position_forecast(features: DataFrame, cutoff_year: int = 2020) -> DataFrame:
    """Train a boosted-tree regressor on classified finishes before
    ``cutoff_year`` and forecast the finishing position of every entry from
    it: (result_id, race_id, driver_id, grid, predicted_position, position)."""
    features = kept(features, "entry_features")
    train = features.where((F.col("race_year") < cutoff_year) & F.col("position").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="position_d", maxIter=30, maxDepth=4, seed=7),
    ])
    model = pipeline.fit(train.withColumn("position_d", F.col("position").cast("double")))
    scored = model.transform(features.where(F.col("race_year") >= cutoff_year))
    return scored.select(
        "result_id", "race_id", "driver_id", "grid", F.col("prediction").alias("predicted_position"), "position"
    )
