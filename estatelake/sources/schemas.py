"""Schemas of the three raw inputs as they land."""

from __future__ import annotations

from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("neighbourhood_group", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("minimum_nights", T.LongType()),
    T.StructField("number_of_reviews", T.LongType()),
    T.StructField("last_review", T.DateType()),
    T.StructField("reviews_per_month", T.DoubleType()),
    T.StructField("availability_365", T.LongType()),
    T.StructField("last_scraped", T.TimestampNTZType()),
])

PROPERTY_SALES_SCHEMA = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("borough", T.IntegerType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("building_class_category", T.StringType()),
    T.StructField("tax_class_at_present", T.StringType()),
    T.StructField("block", T.IntegerType()),
    T.StructField("lot", T.IntegerType()),
    T.StructField("building_class_at_present", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("apartment_number", T.StringType()),
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("residential_units", T.IntegerType()),
    T.StructField("commercial_units", T.IntegerType()),
    T.StructField("total_units", T.IntegerType()),
    T.StructField("land_square_feet", T.StringType()),
    T.StructField("gross_square_feet", T.StringType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("tax_class_at_time_of_sale", T.IntegerType()),
    T.StructField("building_class_at_time_of_sale", T.StringType()),
    T.StructField("sale_price", T.StringType()),
    T.StructField("sale_date", T.StringType()),
])

WEATHER_SHEET_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("new_york1", T.StringType()),
    T.StructField("new_york2", T.StringType()),
    T.StructField("new_york3", T.StringType()),
])

# Sales rows sharing this key are exact copies of each other at the source.
SALES_COPY_KEY = ("_c0",)
