"""Fixed schemas of the tables the jobs read and write.

Reading with a declared schema keeps the plans stable (no inference pass
over 100 TB of files) and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import types as T

WATCHLIST = T.StructType([
    T.StructField("sheet_row", T.LongType()),
    T.StructField("Queries", T.StringType()),
    T.StructField("Tier", T.StringType()),
    T.StructField("Notes", T.StringType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("query_idx", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

POPULATION_DOCS = T.StructType([
    T.StructField("gemrate_id", T.StringType()),
    T.StructField("search_query", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The sales table: 39 columns, unique itemId (ignoring case), append-only.
SALES = T.StructType([
    T.StructField("serialNumber", T.LongType()),
    T.StructField("bids", T.IntegerType()),
    T.StructField("cardDescription", T.StringType()),
    T.StructField("cardId", T.StringType()),
    T.StructField("condition_value", T.StringType()),
    T.StructField("condition_numeric", T.DecimalType(3, 1)),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("date_normal", T.DateType()),
    T.StructField("feedback", T.StringType()),
    T.StructField("fixImage", T.StringType()),
    T.StructField("fixImage2", T.StringType()),
    T.StructField("gemRateId", T.StringType()),
    T.StructField("gradingCompany", T.StringType()),
    T.StructField("hitIndex", T.IntegerType()),
    T.StructField("hitScore", T.DecimalType(10, 3)),
    T.StructField("image", T.StringType()),
    T.StructField("isEbayListing", T.BooleanType()),
    T.StructField("itemId", T.StringType()),
    T.StructField("listingType", T.StringType()),
    T.StructField("listPrice", T.DecimalType(10, 2)),
    T.StructField("notes", T.StringType()),
    T.StructField("originalImage", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("psaSpecId", T.StringType()),
    T.StructField("scrapeSuccess", T.BooleanType()),
    T.StructField("search_query", T.StringType()),
    T.StructField("search_url", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("setUrl", T.StringType()),
    T.StructField("slabSerial", T.StringType()),
    T.StructField("thumbnail", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("universalGemRateId", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("tier", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

# The grade-population table: one row per card, grader and grade.
POPULATION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("search_query", T.StringType()),
    T.StructField("gemrate_id", T.StringType()),
    T.StructField("grading_company", T.StringType()),
    T.StructField("grade_type", T.StringType()),
    T.StructField("grade_value", T.DecimalType(3, 1)),
    T.StructField("grade_count", T.IntegerType()),
    T.StructField("card_description", T.StringType()),
    T.StructField("card_name", T.StringType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("card_year", T.StringType()),
    T.StructField("set_name", T.StringType()),
    T.StructField("parallel", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("card_gem_rate", T.DecimalType(10, 6)),
    T.StructField("card_gems", T.IntegerType()),
    T.StructField("card_total_grades", T.IntegerType()),
    T.StructField("last_population_change", T.DateType()),
    T.StructField("date_fetched", T.DateType()),
    T.StructField("created_at", T.TimestampType()),
])

# Recorded replies of the remote services, one per try of a URL.
SERVICE_SCRIPT = T.StructType([
    T.StructField("script_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("replies", T.ArrayType(T.StructType([
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]))),
])

TABLES = {
    "watchlist": WATCHLIST,
    "search_pages": SEARCH_PAGES,
    "stored_sales": SALES,
    "population_docs": POPULATION_DOCS,
    "population": POPULATION,
    "service_script": SERVICE_SCRIPT,
}

# Text columns of the sales table filled straight from a hit key of the same
# name; an absent key gives '' and an explicit JSON null stays NULL.
SALES_TEXT_FROM_HIT = [
    "cardDescription", "cardId", "feedback", "fixImage", "fixImage2",
    "gemRateId", "gradingCompany", "image", "itemId", "listingType", "notes",
    "originalImage", "platform", "psaSpecId", "seller", "setUrl",
    "slabSerial", "thumbnail", "title", "universalGemRateId", "url",
]
