"""JDBC helpers that can be checked without a database."""

import pytest

from quarry.sources import jdbc


def test_keyword_filter_query_quotes_and_lowercases():
    sql = jdbc.keyword_filter_query("film", "description", ["Drama", "it's 5%"], "rental_rate", 2.5,
                                    columns=["title", "description"])
    assert sql == ("SELECT title, description FROM film WHERE (LOWER(description) LIKE '%drama%' ESCAPE '!' OR "
                   "LOWER(description) LIKE '%it''s 5!%%' ESCAPE '!') AND rental_rate > 2.5")


def test_custom_schema_maps_vendor_types_case_insensitively():
    ddl = jdbc.custom_schema({"id": "SERIAL", "cal": "Calendar", "ts": "timeseries_1", "name": "varchar",
                              "pt": "ST_POINT"})
    assert ddl == "`id` int, `cal` binary, `ts` binary, `pt` binary"


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc.read_table(spark, "jdbc:none", "t", {}, partition_column="id")
