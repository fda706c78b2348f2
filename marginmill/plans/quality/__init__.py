"""Data quality checks on sources, staged data and archived facts."""

from pyspark.sql import DataFrame, SparkSession
from marginmill.operators.joins import union_all
from marginmill.sources.extracts import read_extracts, read_table
from marginmill.star import Star
