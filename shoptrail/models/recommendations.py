"""Recommend popular products from the categories that a user browses.

Products are ranked by popularity, both per category and globally; the ``shelf`` column identifies
the ranking. A user's affinity for a category is the number of its products they have interacted
with, and all users have the same affinity for the global ranking. A product's score is the sum,
over its two rankings, of that affinity times its share of the ranking's interactions.

Rankings are the same for all users, so a user's top products are always among the first few unseen
products in each of their rankings. This avoids a cross join of users and products.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
)

from shoptrail.features.store import Study
from shoptrail.functions.dates import Period
from shoptrail.models.quality import report_quality
from shoptrail.operators.ranking import running_totals, top_per_group
from shoptrail.operators.skew import lookup_join
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table import Table

RECOMMENDATIONS = "user_id bigint, place int, product_id bigint, score double"
PER_USER = 10

WHOLE_SHOP, NO_CATEGORY = "shop", "none"
# Every user's affinity for the global ranking, equivalent to this many product interactions.
SHOP_INTEREST = 10.0

_PAIR = ["user_id", "product_id"]
# Positions are exploded in chunks of this size so that a bot user cannot produce one huge array.
_RUN = 1024


@dataclass(frozen=True)
class Recommender:
    """A popularity-based recommender fitted on one period of events.

    Attributes:
        met: Interactions, as distinct (``user_id``, ``product_id``) pairs.
        shelved: Each product's distinct user count (``audience``) and its ``position`` in each
            ranking (``shelf``). Positions are numbered consecutively across all rankings.
        interests: Per user and ranking, the number of products interacted with (``met``), and the
            ranking's ``first`` and ``last`` position and interaction total (``shelf_audience``).
        shop_audience: The sum of ``audience`` over all products.
    """

    met: DataFrame
    shelved: DataFrame
    interests: DataFrame
    shop_audience: int

    @classmethod
    def fit(cls, events: DataFrame, period: Period) -> "Recommender":
        """Compute popularity rankings and user affinities from the events in ``period``."""
        valid_events = events.filter(period.contains()).dropna(subset=_PAIR)
        interactions = materialize(
            valid_events.groupBy(*_PAIR).agg(F.max("category_id").alias("category_id")),
            "met",
        )
        # If a product has changed category, use the one in which it had the most users.
        top_category = F.max(struct("count", "category_id"))["category_id"].cast(
            "string"
        )
        products = materialize(
            interactions.groupBy("product_id", "category_id")
            .count()
            .groupBy("product_id")
            .agg(
                F.sum("count").alias("audience"),
                coalesce(top_category, lit(NO_CATEGORY)).alias("category"),
            ),
            "products",
        )
        ranking_key = explode(array("category", lit(WHOLE_SHOP))).alias("shelf")
        ranked, grand_totals = running_totals(
            products.select("product_id", "audience", ranking_key),
            [asc("shelf"), desc("audience"), asc("product_id")],
            {"position": lit(1), "audiences": col("audience")},
        )
        rankings = materialize(ranked.drop("audiences"), "shelves")
        ranking_stats = rankings.groupBy("shelf").agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.sum("audience").alias("shelf_audience"),
        )
        affinities = (
            lookup_join(interactions.select(*_PAIR), products, ["product_id"])
            .select("user_id", ranking_key)
            .groupBy("user_id", "shelf")
            .agg(F.count("*").alias("met"))
            .join(materialize(ranking_stats, "shelves"), "shelf")
        )
        num_interactions = max(grand_totals["audiences"] // 2, 1)
        return cls(
            interactions.select(*_PAIR),
            rankings,
            materialize(affinities, "interests"),
            num_interactions,
        )

    def recommend(self, count: int) -> DataFrame:
        """Return each user's ``count`` highest-scoring unseen products.

        A ranking has ``count`` unseen products scoring at least as high as the one at its cutoff.
        Candidates that score below any of the user's cutoffs can therefore be pruned.
        """
        category_weight = expr(f"if(shelf = '{WHOLE_SHOP}', 0, met / shelf_audience)")
        score = col("audience") * (category_weight + SHOP_INTEREST / self.shop_audience)
        cutoff_score = when(col("position") <= col("last"), score).otherwise(0)
        affinities = (
            self.interests.withColumn("position", _candidate_rank_limit(count))
            .join(self.shelved.select("position", "audience"), "position", "left")
            # Each user has at most one row per ranking.
            .withColumn(
                "assured", F.max(cutoff_score).over(Window.partitionBy("user_id"))
            )
            .drop("position", "audience")
        )
        candidates = self._front_of(affinities, count).withColumn("score", score)
        return self._best(candidates.filter("score >= assured"), count)

    def most_popular(self, count: int) -> DataFrame:
        """Return each user's ``count`` most popular unseen products, as a baseline."""
        candidates = self._front_of(
            self.interests.filter(col("shelf") == WHOLE_SHOP), count
        )
        return self._best(
            candidates.withColumn("score", col("audience").cast("double")), count
        )

    def _front_of(self, affinities: DataFrame, count: int) -> DataFrame:
        """Take enough top candidates from each ranking to include ``count`` unseen products."""
        positions = expr(f"sequence(run, least(last, run + {_RUN - 1}))")
        return (
            affinities.withColumn("last", least("last", _candidate_rank_limit(count)))
            .withColumn("run", expr(f"explode(sequence(first, last, {_RUN}))"))
            .withColumn("position", explode(positions))
            .join(self.shelved.drop("shelf"), "position")
        )

    def _best(self, candidates: DataFrame, count: int) -> DataFrame:
        scores = candidates.groupBy(*_PAIR).agg(F.max("score").alias("score"))
        unseen = scores.join(self.met, _PAIR, "left_anti")
        return top_per_group(
            unseen, ["user_id"], [desc("score"), asc("product_id")], count
        )


def _candidate_rank_limit(count: int) -> Column:
    return col("first") + col("met") + (count - 1)


def count_hits(
    label_events: DataFrame, recs_by_method: dict[str, DataFrame]
) -> dict[str, int]:
    """Count, per method, users who interacted with a recommended product in ``label_events``."""
    interactions = label_events.select(*_PAIR).dropna().distinct()
    tagged = [
        df.select(*_PAIR, lit(name).alias("method"))
        for name, df in recs_by_method.items()
    ]
    hits = reduce(DataFrame.union, tagged).join(interactions, _PAIR, "left_semi")
    counts = hits.groupBy("method").agg(count_distinct("user_id")).collect()
    return dict.fromkeys(recs_by_method, 0) | dict(counts)


def recommend_products(
    events: DataFrame, model_dir: str, periods: Study = Study(), count: int = PER_USER
) -> Table:
    """Fit on the feature period and write recommendations for each user active in it.

    The quality report compares their hits in the label period with the popularity baseline.
    """
    spark = events.sparkSession
    recommender = Recommender.fit(events, periods.features)
    table = Table(f"{model_dir}/recommendations", RECOMMENDATIONS)
    recs_by_method = {
        "recommendation_hits": table.overwrite(recommender.recommend(count)).read(
            spark
        ),
        "most_popular_hits": recommender.most_popular(count),
    }
    label_events = events.filter(periods.labels.contains())
    report_quality(spark, model_dir, count_hits(label_events, recs_by_method))
    return table
