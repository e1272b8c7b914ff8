"""Declared schemas of the price record in each layer and of the run log."""

from pyspark.sql import types as T

BRONZE_TEXT_COLUMNS = [
    "date_of_pricing", "row_id", "state_name", "market_name", "productgroup_name",
    "product_name", "variety", "origin", "arrival_in_tonnes", "minimum_price",
    "maximum_price", "modal_price",
]
NAME_COLUMNS = ["state_name", "market_name", "productgroup_name", "product_name",
                "variety", "origin"]
MEASURES = ["arrival_in_tonnes", "minimum_price", "maximum_price", "modal_price"]
PRICE_MEASURES = ["minimum_price", "maximum_price", "modal_price"]

TONNES_TYPE = T.DecimalType(18, 2)
PRICE_TYPE = T.DecimalType(36, 2)
MEASURE_TYPES = {
    "arrival_in_tonnes": TONNES_TYPE,
    "minimum_price": PRICE_TYPE,
    "maximum_price": PRICE_TYPE,
    "modal_price": PRICE_TYPE,
}

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BRONZE_TEXT_COLUMNS]
    + [T.StructField("source_file_load_date", T.TimestampType())]
)

SILVER_COLUMNS = [
    "date_of_pricing", "row_id", *NAME_COLUMNS, *MEASURES,
    "source_file_load_date", "lakehouse_inserted_date", "lakehouse_updated_date",
]

SILVER_SCHEMA = T.StructType([
    T.StructField("date_of_pricing", T.DateType()),
    T.StructField("row_id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in NAME_COLUMNS],
    *[T.StructField(c, MEASURE_TYPES[c]) for c in MEASURES],
    T.StructField("source_file_load_date", T.TimestampType()),
    T.StructField("lakehouse_inserted_date", T.TimestampType()),
    T.StructField("lakehouse_updated_date", T.TimestampType()),
])

# One typed event schema for the feed writer and every reader.
EVENT_SCHEMA = T.StructType([
    T.StructField("arrival_in_tonnes", T.DoubleType()),
    T.StructField("datetime_of_pricing", T.TimestampType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("maximum_price", T.DoubleType()),
    T.StructField("minimum_price", T.DoubleType()),
    T.StructField("modal_price", T.DoubleType()),
    T.StructField("origin", T.StringType()),
    T.StructField("productgroup_name", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("variety", T.StringType()),
    T.StructField("source_stream_load_datetime", T.TimestampType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("process_name", T.StringType()),
    T.StructField("processed_file_table_date", T.DateType()),
    T.StructField("process_status", T.StringType()),
    T.StructField("processed_table_datetime", T.TimestampType()),
])

PLACE_STRUCT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("admin1", T.StringType()),
    T.StructField("admin2", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("timezone", T.StringType()),
])
GEO_RESPONSE_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(PLACE_STRUCT)),
    T.StructField("generationtime_ms", T.DoubleType()),
])

WEATHER_RESPONSE_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("generationtime_ms", T.DoubleType()),
    T.StructField("utc_offset_seconds", T.IntegerType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("daily_units", T.StructType([
        T.StructField("time", T.StringType()),
        T.StructField("temperature_2m_max", T.StringType()),
        T.StructField("temperature_2m_min", T.StringType()),
        T.StructField("rain_sum", T.StringType()),
    ])),
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
        T.StructField("rain_sum", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("market_name", T.StringType()),
])

DIMENSION_SCHEMA_DDL = {
    "state": "state_name string, state_id bigint",
    "market": "market_name string, market_id bigint",
    "variety": "variety string, variety_id bigint",
    "product": "product_name string, productgroup_name string, product_id bigint",
}
