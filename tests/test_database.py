"""Test the JDBC export against an embedded, in-process database."""

import pytest
from py4j.protocol import Py4JJavaError
from marginmill.operators.dimensions import build_date_dimension
from marginmill.schemas import REGIONS
from marginmill.sources.jdbc import Database, embedded_database
from marginmill.star import Star


@pytest.fixture
def database(spark):
    with embedded_database(spark) as url:
        yield Database(spark, url, batch_size=7)


def read_staged_rows(spark, data_dir, source):
    return Star.read(spark, data_dir).staged(source).select(source.columns)


def test_database_enforces_primary_key(spark, database, example_dir):
    regions_df = read_staged_rows(spark, example_dir, REGIONS)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace("stg_regions", regions_df.union(regions_df), "region_id")
