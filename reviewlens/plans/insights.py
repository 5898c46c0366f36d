"""Descriptive jobs over a source folder: geography, reviewer activity, one user's footprint.

Per-user lookups default to the most active reviewer (first of ``top_reviewers``), found by
a join to a one-row DataFrame rather than by collecting the key to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import insights as Q
from reviewlens.plans import tables


def _businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.source(spark, source_dir, "businesses")


def _reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.source(spark, source_dir, "reviews")


def _user_key(spark: SparkSession, source_dir: str, user_id: str | None) -> DataFrame:
    if user_id is not None:
        return Q.user_key_frame(spark, user_id)
    return Q.most_active_reviewer(_reviews(spark, source_dir))


def geo_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: coordinate count, range, mean and bounding-box area."""
    return Q.geo_summary(_businesses(spark, source_dir))


def geo_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: approximate median latitude and longitude."""
    return Q.geo_median(_businesses(spark, source_dir))


def state_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One bubble-map marker per state."""
    return Q.state_markers(_businesses(spark, source_dir))


def reviews_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw review rows per reviewer key."""
    return Q.reviews_per_user(_reviews(spark, source_dir))


def top_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten reviewer keys with the most review rows."""
    return Q.top_reviewers(_reviews(spark, source_dir), 10)


def user_profile(spark: SparkSession, source_dir: str, user_id: str | None = None) -> DataFrame:
    """Numbered reviewer rows of one user (default: the most active reviewer)."""
    return Q.user_profile(
        tables.numbered_reviewers(spark, source_dir), _user_key(spark, source_dir, user_id)
    )


def user_reviewed_items(spark: SparkSession, source_dir: str, user_id: str | None = None) -> DataFrame:
    """Business keys of one user's review rows, repeats kept."""
    return Q.user_reviewed_items(_reviews(spark, source_dir), _user_key(spark, source_dir, user_id))


def businesses_reviewed_by(spark: SparkSession, source_dir: str, user_id: str | None = None) -> DataFrame:
    """Catalogue rows one user reviewed, each once."""
    return Q.businesses_reviewed_by(
        _businesses(spark, source_dir), _reviews(spark, source_dir), _user_key(spark, source_dir, user_id)
    )


def user_state_footprint(spark: SparkSession, source_dir: str, user_id: str | None = None) -> DataFrame:
    """Per state, the catalogue rows one user reviewed."""
    return Q.user_state_footprint(
        _businesses(spark, source_dir), _reviews(spark, source_dir), _user_key(spark, source_dir, user_id)
    )


def user_state_footprint_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (user, state), the catalogue rows the user reviewed."""
    return Q.user_state_footprint_all(_businesses(spark, source_dir), _reviews(spark, source_dir))


def best_catalog_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """One catalogue row per business key: highest stars, then most reviews, then earliest."""
    numbered = tables.numbered(spark, source_dir, "businesses", "_input_position", long_ids=True)
    return Q.best_catalog_row(numbered, "_input_position")


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review dates typed leniently as a day and as a moment."""
    return Q.parse_review_dates(_reviews(spark, source_dir))



def checkin_visits_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-in visits per business per month."""
    return Q.checkin_visits_by_month(tables.source(spark, source_dir, "checkins"))


def tips_per_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips, tipping users and compliments per business key."""
    return Q.tips_per_business(tables.source(spark, source_dir, "tips"))


def business_rating_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed review ratings per business against the catalogue's own figures."""
    return Q.business_rating_drift(_reviews(spark, source_dir), best_catalog_row(spark, source_dir))


def photo_label_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Photos and captioned photos per business and label."""
    return Q.photo_label_mix(tables.source(spark, source_dir, "photos"))

# Reference SQL (DuckDB dialect) for the jobs above.
_TOP_REVIEWER_SQL = """top_user AS (
    SELECT user_id FROM reviews WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)"""

_AREA_SQL = """CASE WHEN (max(latitude) - min(latitude)) * (max(longitude) - min(longitude)) = 0 THEN 0.1
         ELSE (max(latitude) - min(latitude)) * (max(longitude) - min(longitude)) END"""

GEO_SUMMARY_SQL = f"""
SELECT state, count(latitude) AS count, min(latitude) AS min_lat, max(latitude) AS max_lat,
       avg(latitude) AS avg_lat, min(longitude) AS min_lon, max(longitude) AS max_lon,
       avg(longitude) AS avg_lon, {_AREA_SQL} AS area
FROM businesses GROUP BY state
"""

GEO_MEDIAN_SQL = """
SELECT state, quantile_disc(latitude, 0.5) AS median_lat, quantile_disc(longitude, 0.5) AS median_lon
FROM businesses GROUP BY state
"""

STATE_MARKERS_SQL = f"""
SELECT state, quantile_disc(latitude, 0.5) AS lat, quantile_disc(longitude, 0.5) AS lon,
       {_AREA_SQL} AS size, CAST(count(latitude) AS VARCHAR) || ' businesses' AS label
FROM businesses GROUP BY state
"""

REVIEWS_PER_USER_SQL = """
SELECT user_id, count(*) AS count FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_REVIEWERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, user_id) AS INTEGER) AS position, user_id, count
FROM (SELECT user_id, count(*) AS count FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY count DESC, user_id LIMIT 10
"""

USER_PROFILE_SQL = f"""
WITH {_TOP_REVIEWER_SQL},
numbered AS (SELECT user_id, name, CAST(row_number() OVER () AS INTEGER) AS user_id_numeric FROM reviewers)
SELECT user_id_numeric, user_id, name FROM numbered WHERE user_id IN (SELECT user_id FROM top_user)
"""

USER_REVIEWED_ITEMS_SQL = f"""
WITH {_TOP_REVIEWER_SQL}
SELECT business_id FROM reviews WHERE user_id IN (SELECT user_id FROM top_user)
"""

BUSINESSES_REVIEWED_BY_SQL = f"""
WITH {_TOP_REVIEWER_SQL}
SELECT business_id, name, state FROM businesses
WHERE business_id IN (SELECT business_id FROM reviews WHERE user_id IN (SELECT user_id FROM top_user))
"""

USER_STATE_FOOTPRINT_SQL = f"""
WITH {_TOP_REVIEWER_SQL}
SELECT state, count(*) AS count FROM businesses
WHERE business_id IN (SELECT business_id FROM reviews WHERE user_id IN (SELECT user_id FROM top_user))
GROUP BY state
"""

USER_STATE_FOOTPRINT_ALL_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, business_id FROM reviews
               WHERE user_id IS NOT NULL AND business_id IS NOT NULL)
SELECT p.user_id, b.state, count(*) AS count
FROM pairs p JOIN businesses b ON b.business_id = p.business_id
GROUP BY p.user_id, b.state
"""

BEST_CATALOG_ROW_SQL = """
SELECT * EXCLUDE (pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
        ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST, pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM businesses)
    WHERE business_id IS NOT NULL)
WHERE rn = 1
"""

PARSE_DATES_SQL = """
SELECT review_id, date AS date_text,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS moment
FROM reviews
"""

CHECKIN_VISITS_BY_MONTH_SQL = """
SELECT business_id, strftime(moment, '%Y-%m') AS month, count(*) AS visits
FROM (
    SELECT business_id,
           CASE WHEN regexp_full_match(visit, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(visit, '%Y-%m-%d %H:%M:%S') END AS moment
    FROM (SELECT DISTINCT business_id, date FROM checkins WHERE business_id IS NOT NULL),
         unnest(string_split(date, ', ')) AS v(visit))
WHERE moment IS NOT NULL
GROUP BY business_id, strftime(moment, '%Y-%m')
"""

TIPS_PER_BUSINESS_SQL = """
SELECT business_id, count(*) AS tips, count(DISTINCT user_id) AS users, sum(compliment_count) AS compliments
FROM tips WHERE business_id IS NOT NULL GROUP BY business_id
"""

BUSINESS_RATING_DRIFT_SQL = f"""
WITH best AS ({BEST_CATALOG_ROW_SQL}),
observed AS (
    SELECT business_id, count(*) AS review_rows,
           count(*) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS usable_ratings,
           avg(stars) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS mean_stars
    FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id)
SELECT o.business_id, o.review_rows, o.usable_ratings, o.mean_stars,
       b.stars AS catalog_stars, b.review_count AS catalog_review_count,
       o.mean_stars - b.stars AS stars_gap
FROM observed o LEFT JOIN best b ON b.business_id = o.business_id
"""

PHOTO_LABEL_MIX_SQL = """
SELECT business_id, label, count(*) AS photos,
       count(*) FILTER (WHERE caption IS NOT NULL AND trim(caption) <> '') AS captioned
FROM (SELECT DISTINCT * FROM photos WHERE business_id IS NOT NULL)
GROUP BY business_id, label
"""
