"""Answering recommendation requests from user and item factor tables.

Factor tables are ``id int, features array<float>`` (the layout of a fitted ALS model's
``userFactors`` / ``itemFactors``). Requests are ``request_id, user_id, count, state``.

A request's user is resolved through the ratings table (the lowest numeric id of ratings
rows with its key). Each distinct user is scored once, at the largest count any of its
requests asks for, by the top-k operator (``operators.topk``); each request then takes its
own cut.
Three state modes:

* after    - cut to the top ``count`` first, then keep items in the requested state (the
             service's behaviour), so fewer than ``count`` rows may remain;
* widened  - like ``after``, but a request left empty is retried over the user's best
             ``pool`` items, filtered and then cut;
* before   - restrict candidates to the state first, so the list fills up to ``count``.

A null or empty request state keeps every state. Catalogue details come from a join on the
numeric business id; no step runs one action per request or per item.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.config import checkpoint_dir
from reviewlens.operators.topk import among_best_by_dot, top_items_by_dot
from reviewlens.schemas import CATALOG_DETAIL_COLUMNS

WIDENED_POOL = 50_000
FEW_ITEMS = 4096
ANSWER_COLUMNS = (
    "request_id", "user_id", "rank", "business_id_numeric", "business_id", "score",
    *CATALOG_DETAIL_COLUMNS,
)


def user_index(ratings: DataFrame) -> DataFrame:
    """One row per user key of ratings with the lowest numeric id it carries (a key repeated
    on several reviewer rows has several ids; requests use the lowest)."""
    return ratings.groupBy("user_id").agg(F.min("user_id_numeric").alias("user_id_numeric"))


def resolve_user_index(requests: DataFrame, ratings_or_index: DataFrame) -> DataFrame:
    """Requests whose user key occurs in ratings, with the lowest numeric id of that key.
    Accepts the ratings table or its ``user_index`` (indexing an index changes nothing)."""
    return requests.join(user_index(ratings_or_index), "user_id").select("request_id", "user_id", "user_id_numeric")


def invalid_requests(requests: DataFrame, ratings_or_index: DataFrame) -> DataFrame:
    """Requests that cannot be served: 'bad_count' (null, zero or negative), else
    'unknown_user' (no ratings row with the key)."""
    known = ratings_or_index.select("user_id").distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("count").isNull() | (F.col("count") <= 0), "bad_count")
        .when(F.col("_known").isNull(), "unknown_user")
    )
    return (
        requests.join(known, "user_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("request_id", "user_id", "reason")
    )


def servable_requests(requests: DataFrame, ratings_or_index: DataFrame) -> DataFrame:
    """Requests with a known user and positive count, with ``user_id_numeric``."""
    resolved = resolve_user_index(requests, ratings_or_index)
    return (
        requests.where(F.col("count") > 0)
        .join(resolved.select("request_id", "user_id_numeric"), "request_id")
        .select("request_id", "user_id", "user_id_numeric", "count", "state")
    )


def rank_items(
    users: DataFrame, user_factors: DataFrame, item_factors: DataFrame, limit_col: str
) -> DataFrame:
    """Best ``limit_col`` items for each row of ``users`` (``user_id_numeric``, limit):
    ``user_id_numeric, rank, business_id_numeric, score``."""
    queries = users.join(
        user_factors.select(F.col("id").alias("user_id_numeric"), "features"), "user_id_numeric"
    )
    items = item_factors.select(F.col("id").alias("business_id_numeric"), "features")
    return top_items_by_dot(
        queries, items, query_keys=["user_id_numeric"], query_vec="features", limit_col=limit_col,
        item_key="business_id_numeric", item_vec="features",
    )


def fold_lists(ranked: DataFrame) -> DataFrame:
    """Flat ranked rows to one ordered ``recommendations`` list per user."""
    entry = F.struct(F.col("rank"), F.col("business_id_numeric"), F.col("score").alias("rating"))
    ordered = F.array_sort(F.collect_list(entry))
    return ranked.groupBy("user_id_numeric").agg(
        F.transform(ordered, lambda x: F.struct(x["business_id_numeric"], x["rating"])).alias(
            "recommendations"
        )
    )


def recommend_top_k(user_factors: DataFrame, item_factors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best items of every user with factors, as one ordered list per user."""
    users = user_factors.select(F.col("id").alias("user_id_numeric"), F.lit(k).alias("_k"))
    return fold_lists(rank_items(users, user_factors, item_factors, "_k"))


def rank_for_known_users(model: ALSModel, k: int = 10, few_items: int = FEW_ITEMS) -> DataFrame:
    """The ``k`` best items of every user that ``model`` knows:
    ``user_id_numeric, rank, business_id_numeric, score``.

    The model's own recommender scores every pair of a user and an item. That is quick for up to
    ``few_items``; top-k scoring passes over most pairs of larger models. Either way listed items of
    equal score go by falling id. Which of them are listed at all, if not all fit, is open.
    """
    if model.itemFactors.limit(few_items + 1).count() <= few_items:
        return flatten_recommendations(model.recommendForAllUsers(k))
    users = model.userFactors.select(F.col("id").alias("user_id_numeric"), F.lit(k).alias("_k"), "features")
    items = model.itemFactors.select(F.col("id").alias("business_id_numeric"), "features")
    ranked = top_items_by_dot(
        users, items, query_keys=["user_id_numeric"], query_vec="features", limit_col="_k",
        item_key="business_id_numeric", item_vec="features",
    )
    order = Window.partitionBy("user_id_numeric").orderBy(F.desc("score"), F.desc("business_id_numeric"))
    return ranked.withColumn("rank", F.row_number().over(order))


def flatten_recommendations(lists: DataFrame) -> DataFrame:
    """One row per list element with its 1-based position as ``rank``."""
    exploded = lists.select("user_id_numeric", F.posexplode("recommendations").alias("pos", "rec"))
    return exploded.select(
        "user_id_numeric",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.business_id_numeric").alias("business_id_numeric"),
        F.col("rec.rating").alias("score"),
    )


def request_user_limits(servable: DataFrame) -> DataFrame:
    """One row per requested user: the largest count asked for that user."""
    return servable.groupBy("user_id_numeric").agg(F.max("count").alias("max_count"))


def recommend_request_users(
    servable: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """One list per distinct requested user, as long as its largest request."""
    limits = request_user_limits(servable)
    lists = fold_lists(rank_items(limits, user_factors, item_factors, "max_count"))
    return limits.join(lists, "user_id_numeric").select("user_id_numeric", "max_count", "recommendations")


def state_matches(request_state: Column, item_state: Column) -> Column:
    """True when the item is in the requested state (exact text); a null or empty request
    state accepts every item."""
    wants_all = request_state.isNull() | (request_state == "")
    return wants_all | (item_state == request_state)


def filter_by_state(rows: DataFrame, state: str | None, state_col: str = "state") -> DataFrame:
    """Rows whose ``state_col`` equals ``state`` exactly; ``None`` or ``""`` keeps all."""
    return rows.where(state_matches(F.lit(state).cast("string"), F.col(state_col)))


def _catalogue(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        "business_id_numeric", "business_id", *[F.col(c).alias(f"_cat_{c}") for c in CATALOG_DETAIL_COLUMNS]
    )


def enrich_recommendations(ranked: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ranked items with the catalogue details of their business (one join, not one lookup
    per item); items missing from the catalogue drop out."""
    details = catalogue.select("business_id_numeric", "business_id", *CATALOG_DETAIL_COLUMNS)
    return ranked.join(details, "business_id_numeric")


def _finish(rows: DataFrame, rank_order: Column, cut_to_count: bool = False) -> DataFrame:
    """Renumber surviving rows 1.. per request (optionally keeping the first ``count``)
    and give the answer columns."""
    renumber = Window.partitionBy("request_id").orderBy(rank_order)
    ranked = rows.withColumn("rank", F.row_number().over(renumber).cast("int"))
    if cut_to_count:
        ranked = ranked.where(F.col("rank") <= F.col("count"))
    return ranked.select(
        *[F.col(f"_cat_{c}").alias(c) if c in CATALOG_DETAIL_COLUMNS else F.col(c) for c in ANSWER_COLUMNS]
    )


def answer_after_cut(servable: DataFrame, ranked: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each request's top ``count`` items of ``ranked``, then the state filter, renumbered.

    ``ranked`` must hold at least each user's largest count of items.
    """
    cut = servable.join(ranked.withColumnRenamed("rank", "_pre_rank"), "user_id_numeric").where(
        F.col("_pre_rank") <= F.col("count")
    )
    kept = cut.join(_catalogue(catalogue), "business_id_numeric").where(
        state_matches(F.col("state"), F.col("_cat_state"))
    )
    return _finish(kept, F.col("_pre_rank"))


def answer_requests_after(
    servable: DataFrame, user_factors: DataFrame, item_factors: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """The service's answer: cut to ``count`` first, then filter by state."""
    ranked = rank_items(request_user_limits(servable), user_factors, item_factors, "max_count")
    return answer_after_cut(servable, ranked, catalogue)


def answer_requests_widened(
    servable: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    catalogue: DataFrame,
    pool: int = WIDENED_POOL,
) -> DataFrame:
    """``after`` answers; requests left empty retry over the user's best ``pool`` items,
    keep the requested state and take the first ``count``.

    The retry ranks the items of the state and drops those outside the pool: the same rows as
    ranking the pool and filtering it, with ``count`` rows per request instead of ``pool``.
    """
    # The first answers feed both the result and the search for empty requests; they are
    # materialised once (they hold at most ``count`` rows per request).
    checkpoint_dir(servable.sparkSession)
    first = answer_requests_after(servable, user_factors, item_factors, catalogue).checkpoint(eager=True)
    empty = servable.join(first.select("request_id").distinct(), "request_id", "left_anti")
    return first.unionByName(answer_requests_state_first(empty, user_factors, item_factors, catalogue, pool))


def answer_requests_state_first(
    servable: DataFrame, user_factors: DataFrame, item_factors: DataFrame, catalogue: DataFrame, pool: int | None = None
) -> DataFrame:
    """Candidates restricted to the requested state before ranking; lists fill to ``count``. With
    ``pool``, only a user's ``pool`` best items of all states are candidates.

    Each distinct (user, state) is scored once at its largest count, against the items of
    that state only (or all items for a null or empty state).
    """
    wants_all = F.col("state").isNull() | (F.col("state") == "")
    keyed = servable.withColumn("_group", F.when(wants_all, F.lit(None)).otherwise(F.col("state"))).withColumn(
        "_all_states", wants_all
    )
    limits = keyed.groupBy("user_id_numeric", "_group", "_all_states").agg(F.max("count").alias("_limit"))
    queries = limits.join(
        user_factors.select(F.col("id").alias("user_id_numeric"), "features"), "user_id_numeric"
    )
    cat = _catalogue(catalogue)
    candidates = item_factors.select(F.col("id").alias("business_id_numeric"), "features").join(
        cat.select("business_id_numeric", F.col("_cat_state").alias("_group")), "business_id_numeric"
    )
    ranked = top_items_by_dot(
        queries, candidates,
        query_keys=["user_id_numeric", "_group", "_all_states"], query_vec="features", limit_col="_limit",
        item_key="business_id_numeric", item_vec="features", group_col="_group", all_col="_all_states",
    ).withColumnRenamed("rank", "_pre_rank")
    if pool is not None:
        vectors = user_factors.select(F.col("id").alias("user_id_numeric"), "features")
        items = item_factors.select(F.col("id").alias("business_id_numeric"), "features")
        ranked = among_best_by_dot(
            ranked.join(vectors, "user_id_numeric"), items, pool,
            query_vec="features", item_key="business_id_numeric", item_vec="features",
        ).drop("features")
    rows = (
        keyed.join(ranked, [keyed["user_id_numeric"] == ranked["user_id_numeric"],
                            keyed["_all_states"] == ranked["_all_states"],
                            keyed["_group"].eqNullSafe(ranked["_group"])])
        .drop(ranked["user_id_numeric"]).drop(ranked["_group"]).drop(ranked["_all_states"])
        .where(F.col("_pre_rank") <= F.col("count"))
        .join(cat, "business_id_numeric")
    )
    return _finish(rows, F.col("_pre_rank"))


def recommendations_json(requests: DataFrame, answer: DataFrame) -> DataFrame:
    """Each request's answer as the service's JSON array of six-field records in rank order;
    requests with no answer rows get ``[]``. Null fields are written as JSON null."""
    record = F.struct(F.col("rank"), *[F.col(c) for c in CATALOG_DETAIL_COLUMNS])
    folded = answer.groupBy("request_id").agg(F.array_sort(F.collect_list(record)).alias("_recs"))
    six = F.transform("_recs", lambda x: F.struct(*[x[c].alias(c) for c in CATALOG_DETAIL_COLUMNS]))
    folded = folded.select("request_id", F.to_json(six, {"ignoreNullFields": "false"}).alias("_json"))
    return requests.join(folded, "request_id", "left").select(
        "request_id", "user_id", F.coalesce(F.col("_json"), F.lit("[]")).alias("response")
    )


STATE_MODES = ("after", "widened", "before")


def answer_requests(
    requests: DataFrame,
    ratings: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    catalogue: DataFrame,
    state_mode: str = "after",
    pool: int = WIDENED_POOL,
) -> DataFrame:
    """Answer a table of requests (``request_id, user_id, count, state``).

    ``state_mode``: ``after`` cuts to ``count`` then filters by state (the service's behaviour),
    ``widened`` retries empty answers over ``pool`` candidates, ``before`` restricts
    candidates to the state first. Unknown users, users without factors and counts below
    one give no rows.
    """
    servable = servable_requests(requests, ratings)
    if state_mode == "after":
        return answer_requests_after(servable, user_factors, item_factors, catalogue)
    if state_mode == "widened":
        return answer_requests_widened(servable, user_factors, item_factors, catalogue, pool)
    if state_mode == "before":
        return answer_requests_state_first(servable, user_factors, item_factors, catalogue)
    raise ValueError(f"state_mode must be one of {STATE_MODES}, not {state_mode!r}")
