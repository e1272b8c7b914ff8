from agrolake.plans import exports
from agrolake.schemas import BRONZE_SCHEMA
from agrolake.session import new_work_dir
from tests.oracle import assert_same, duck, spark_rows


def test_csv_copy_reads_back_unchanged(spark, odd_dir):
    assert_same(exports.export_prices_formats(spark, odd_dir), duck(odd_dir),
                exports.EXPORT_PRICES_FORMATS_SQL)


def test_every_copy_reads_back_the_same_rows_including_awkward_text(spark, odd_dir):
    # Made-up rows for the test: quotes, commas, newlines, spaces, empty text and NULLs.
    odd = spark.createDataFrame(
        [('a,"b"', "", None, " x ", "é\nz", "", "  ", "\\", "NR", "1,200", " 7 ", "", None)],
        BRONZE_SCHEMA)
    df = spark.read.parquet(f"{odd_dir}/price_reports.parquet").unionByName(odd)
    paths = exports.export_copies(spark, df, new_work_dir(spark, "export-test"))
    want = spark_rows(df)
    for fmt, path in paths.items():
        assert spark_rows(exports.read_copy(spark, fmt, path)) == want, fmt


def test_inferred_types_follow_the_values(spark, odd_dir):
    df = exports.infer_csv_schema(spark, odd_dir)
    types = dict(df.dtypes)
    assert types["source_file_load_date"] == "timestamp"
    assert types["state_name"] == "string"
    assert types["arrival_in_tonnes"] == "string"  # 'NR' occurs among the values
    assert df.count() == spark.read.parquet(f"{odd_dir}/price_reports.parquet").count()
