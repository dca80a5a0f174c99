"""CSV exports and reports at the byte level. The rows are made up for the tests."""

from __future__ import annotations

import glob
import os

import pytest
from idrecon.sources.schemas import MissingColumnsError


def write(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_missing_required_column_fails(spark):
    from idrecon.sources.schemas import MissingColumnsError, conform_columns

    with pytest.raises(MissingColumnsError):
        conform_columns(spark.createDataFrame([("a",)], "first_name string"), "roster")
