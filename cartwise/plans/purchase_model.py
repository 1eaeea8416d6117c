"""How likely a shopper is to newly buy a code: a logistic regression learned from an earlier month.

A score says how near a code is to what the shopper bought.  The model weighs
it against how many shoppers buy the code at all and how much this one buys.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import SHOPPER
from cartwise.functions.sizing import broadcast_if_small
from cartwise.plans.backtest import newly_bought
from cartwise.plans.run import ScoringRun

FEATURES = ("score", "code_shoppers", "code_affinity", "shopper_codes", "shopper_affinity")
#: About how many scored pairs are learned from.  A larger month is sampled by the hash of shopper and code.
LEARNED_PAIRS = 2_000_000


@dataclass(frozen=True)
class PurchaseModel:
    intercept: float
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)

    def probability(self) -> Column:
        """The chance as a plain expression over the features, above 0 and below 1."""
        z = sum((F.col(f"f_{name}") * w for name, w in zip(FEATURES, self.weights)), F.lit(self.intercept))
        return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), z))))


def scored_pairs(run: ScoringRun, until: dt.date) -> DataFrame:
    """The run's scores with features ``f_*``, and whether the shopper newly bought the code by ``until``.

    Codes count by their share of all shoppers, so months of different size compare.
    """
    affinity = run.member_subcat_affinity
    shoppers = affinity.groupBy(*SHOPPER).agg(
        F.log(F.count(F.lit(1))).alias("f_shopper_codes"), F.log(F.sum("affinity") + 1e-6).alias("f_shopper_affinity"))
    everyone = max(1, shoppers.count())
    codes = affinity.groupBy("subcat").agg(
        F.log((F.count(F.lit(1)) + 0.5) / everyone).alias("f_code_shoppers"),
        F.log((F.sum("affinity") + 1e-6) / everyone).alias("f_code_affinity"))
    bought = newly_bought(run, until).withColumn("bought", F.lit(True))
    scores = run.subcat_member_scores.select(*SHOPPER, "subcat", "score", F.log("score").alias("f_score"))
    with_codes = scores.join(broadcast_if_small(codes, run.cfg.broadcast_row_limit), "subcat", "left")
    rows = _left_join(_left_join(with_codes, shoppers, SHOPPER), bought, (*SHOPPER, "subcat"))
    unseen = {"f_code_shoppers": math.log(0.5 / everyone), "f_code_affinity": math.log(1e-6 / everyone)}
    return rows.fillna({"bought": False, **unseen})


def _left_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """A left join on ``keys`` in which null equals null: a card may have no date."""
    named = right.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) if k == "created" else F.col(k) == F.col(f"_{k}") for k in keys]
    return left.join(named, same, "left").drop(*[f"_{k}" for k in keys])


def learn(run: ScoringRun, until: dt.date, most: int = LEARNED_PAIRS) -> PurchaseModel:
    """Learn from a run's scores and what was newly bought from its date to ``until``.

    A month in which nothing or everything was bought gives every pair the same chance.
    """
    pairs = run.keep(scored_pairs(run, until))
    n, hits = pairs.agg(F.count(F.lit(1)), F.count_if("bought")).first()
    if hits in (0, n):
        return PurchaseModel(math.log((hits + 1) / (n - hits + 1)))
    share = min(1.0, most / n)
    drawn = pairs.where(F.pmod(F.xxhash64(*SHOPPER, "subcat"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    rows = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features").transform(
        drawn.withColumn("label", F.col("bought").cast("double")))
    fitted = LogisticRegression(regParam=1e-6).fit(rows.select("features", "label"))
    return PurchaseModel(float(fitted.intercept), tuple(map(float, fitted.coefficients)))


def predict(run: ScoringRun, model: PurchaseModel, until: dt.date) -> DataFrame:
    """(shopper, subcat, score, probability, bought) for every score of the run."""
    return scored_pairs(run, until).select(*SHOPPER, "subcat", "score", model.probability().alias("probability"), "bought")
