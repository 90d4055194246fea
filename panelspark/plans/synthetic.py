"""Synthetic difference-in-differences of the school closures.

Treated and control units had different scores long before the closures.  This
job weights controls and earlier editions so that they track the treated units
until 2019, and compares the change to 2021 under these weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.synthetic import control_weights, period_weights, synthetic_effects
from panelspark.plans.did import model_input_frame
from panelspark.session import materialize, source_table_path
from panelspark.sources.files import replace_partitions

EARLIER = [2011, 2013, 2015, 2017, 2019]
EVENT_YEAR = 2021
SEGMENT = ["disciplina"]


def unit_paths(model_input: DataFrame) -> DataFrame:
    """Units with an outcome in every earlier edition and in 2021: ``path`` (the
    earlier outcomes), ``last`` and ``treated``."""
    def outcome(year: int):
        return F.max(F.when(F.col("ano") == year, F.col("media")))

    units = model_input.groupBy(*SEGMENT, "id_municipio").agg(
        F.max("sem_estrategia").alias("treated"), F.array(*[outcome(y) for y in EARLIER]).alias("path"), outcome(EVENT_YEAR).alias("last"))
    return units.where(F.col("last").isNotNull() & ~F.exists("path", lambda x: x.isNull()))


def synthetic_did_table(model_input: DataFrame, weights_path: tuple[str, str] | None = None) -> DataFrame:
    """Effect per subject.  ``weights_path`` names the tables that get the
    weights of control units and of earlier editions."""
    units = materialize(unit_paths(model_input))
    k, is_control = len(EARLIER), F.col("treated") == 0
    controls = units.where(is_control)
    changes = controls.select(*SEGMENT, F.explode(F.transform(F.sequence(F.lit(1), F.lit(k - 1)), lambda t: F.get("path", t) - F.get("path", t - 1))).alias("change"))
    spread = changes.groupBy(*SEGMENT).agg(F.var_pop("change").alias("s2"))
    sizes = units.groupBy(*SEGMENT).agg(
        F.sum("treated").alias("n_treated"), F.sum(F.when(is_control, 1).otherwise(0)).alias("n_control"),
        F.array(*[F.avg(F.when(~is_control, F.col("path")[i])) for i in range(k)]).alias("mean_path"))
    sizes = materialize(sizes.join(spread, SEGMENT, "left").withColumn("ridge", 5 * F.sqrt("n_treated") * F.col("s2")))
    fitted = sizes.where("n_treated > 0 and n_control > 1 and s2 > 0")

    usable = controls.join(F.broadcast(fitted.select(*SEGMENT)), SEGMENT)  # one row per subject
    weights = materialize(control_weights(usable, fitted, SEGMENT, k))
    editions = materialize(period_weights(usable, SEGMENT, k))
    if weights_path:
        by_edition = editions.select(*SEGMENT, F.explode(F.arrays_zip(F.array(*map(F.lit, EARLIER)).alias("ano"), F.col("v").alias("weight"))).alias("e"))
        replace_partitions(weights.select(*SEGMENT, "id_municipio", F.col("w").alias("weight")), weights_path[0], SEGMENT)
        replace_partitions(by_edition.select(*SEGMENT, "e.*"), weights_path[1], SEGMENT)
    both = units.where(~is_control).withColumn("w", F.lit(None).cast("double")).unionByName(weights)
    effects = synthetic_effects(both.join(F.broadcast(editions), SEGMENT), SEGMENT)
    return (model_input.select(*SEGMENT).distinct().join(sizes, SEGMENT, "left").join(effects, SEGMENT, "left").select(
        *SEGMENT, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_treated", "n_control")], "estimate", "std_error"))


def synthetic_did(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic DiD per subject; the weights stay in two lasting tables."""
    paths = tuple(source_table_path(spark, name, root) for name in ("synthetic_unit_weights", "synthetic_edition_weights"))
    return synthetic_did_table(materialize(model_input_frame(spark, root)), paths)
