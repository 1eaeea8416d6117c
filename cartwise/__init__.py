"""cartwise: retail purchase analytics and recommendations on Spark.

Store and online sales become time-decayed shopper affinities; co-purchase
similarity turns them into scores for products a shopper has not bought;
seasonality, reminders, business rules and club stock adjust the scores;
diversified top-N feeds are published per membership or cardholder.

Every step is a ``DataFrame -> DataFrame`` function in :mod:`cartwise.operators`;
:mod:`cartwise.plans` chains them into the run's jobs.
"""

from cartwise.config import RunConfig

__all__ = ["RunConfig"]
