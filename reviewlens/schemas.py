"""Column names and schemas of the site's tables and of the derived ratings table."""

from __future__ import annotations

BUSINESS_COLUMNS = (
    "business_id", "name", "address", "city", "state", "postal_code", "latitude",
    "longitude", "stars", "review_count", "is_open", "attributes", "categories",
)

REVIEWS_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, useful bigint, "
    "funny bigint, cool bigint, text string, date string"
)

REVIEW_COLUMNS = (
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date",
)

# Column order of the ratings table: the order two USING joins produce.
RATINGS_COLUMNS = (
    "business_id", "user_id", "review_id_numeric", "review_id", "stars",
    "user_id_numeric", "business_id_numeric",
)

# Catalogue fields returned with each recommendation.
CATALOG_DETAIL_COLUMNS = ("name", "stars", "review_count", "address", "city", "state")

# The six source tables of the site and their file names in a source folder.
SOURCE_TABLES = {
    "business": "businesses",
    "user": "reviewers",
    "review": "reviews",
    "tip": "tips",
    "checkin": "checkins",
    "photo": "photos",
}


def table_path(source_dir: str, table: str) -> str:
    """Path of one Parquet table inside a folder of source tables."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"
