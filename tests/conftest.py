"""Shared fixtures: one local session per test run and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from panelspark.session import build_session

TABLES = [
    "survey_sheet", "assessment_scores", "quality_index", "enrolments", "school_census",
    "population_age", "population_total", "municipal_gdp", "education_spending",
    "teaching_indicators", "socioeconomic_index", "school_reopening", "assessment_participation",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelspark-tests-")
    session = build_session("local[*]", 8, "panelspark-tests", extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.panelspark.output.dir": os.path.join(scratch, "out"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    """DuckDB connection with every study table registered as a view."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con
