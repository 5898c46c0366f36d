"""Answers for users a model doesn't know: the best-rated businesses of the state they ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.ratings import join_splitting_hot_keys
from reviewlens.schemas import CATALOG_DETAIL_COLUMNS

HOT_SHARE = 0.01
PARTS = 64
# Lists are looked up by a label: "a" for all businesses, "s:<state>" for those of one state.
_EVERYWHERE = "a"


def answer_unknown_requests(requests: DataFrame, known_users: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``request_id, user_id, rank, business_id`` and catalogue details for requests with a positive count
    from users outside ``known_users``.

    ``catalogue`` holds one row per business key. Businesses rank by stars, then review count (nulls
    last in both), then key. A null or empty state admits all. One list per state, as long as its
    largest request, serves all requests.
    """
    label = F.when(F.coalesce("state", F.lit("")) == "", _EVERYWHERE).otherwise(F.concat(F.lit("s:"), "state"))
    asked = requests.where("count > 0").join(known_users.select("user_id").distinct(), "user_id", "left_anti").select(
        "request_id", "user_id", "count", label.alias("list")
    )
    lengths = asked.groupBy("list").agg(F.max("count").alias("length"))
    labels = F.explode(F.array_compact(F.array(F.lit(_EVERYWHERE), F.concat(F.lit("s:"), "state"))))
    candidates = join_splitting_hot_keys(catalogue.select("business_id", *CATALOG_DETAIL_COLUMNS, labels.alias("list")), lengths, "list", HOT_SHARE)
    lists = candidates.withColumn("part", F.pmod(F.xxhash64("business_id"), F.lit(PARTS)))
    # A large state is cut down part by part before its best are ranked together.
    for keys in (["list", "part"], ["list"]):
        order = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("stars"), F.desc_nulls_last("review_count"), "business_id")
        lists = lists.withColumn("rank", F.row_number().over(order).cast("int")).where("rank <= length")
    return join_splitting_hot_keys(asked, lists.drop("length", "part"), "list", HOT_SHARE).where("rank <= count").select(
        "request_id", "user_id", "rank", "business_id", *CATALOG_DETAIL_COLUMNS
    )
