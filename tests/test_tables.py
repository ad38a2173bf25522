"""The declared table layouts equal what the delivered files hold."""

import os

import pytest

from tripkit.schemas import TABLE_SCHEMAS
from tripkit.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TABLE_SCHEMAS))
def test_declared_layout_matches_files(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(data, f"{name}.parquet")):
        pytest.skip("table absent")
    inferred = read_table(spark, data, name, infer=True).schema
    declared = TABLE_SCHEMAS[name]
    assert [(f.name, f.dataType) for f in inferred.fields] == [(f.name, f.dataType) for f in declared.fields]
