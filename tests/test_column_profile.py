"""The column profile against one plain-SQL statement per column."""

import pytest

from meterflow.plans import catalog
from tests.support import data_dir, duck_rows, normalised


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_of_every_column(spark, scale):
    folder = data_dir(scale)
    trips = catalog.trips(spark, folder)
    found = {tuple(row[:2]): row[2:] for row in normalised(catalog.delivery_column_profile(spark, folder).collect())}
    expected = {}
    for name, kind in trips.dtypes:
        if name.startswith("_"):
            continue
        real = f"CASE WHEN NOT isnan({name}) THEN {name} END" if kind == "double" else name
        number = real if kind in ("int", "bigint", "double") else "NULL"
        time = name if kind.startswith("timestamp") else "NULL"
        nan = f"coalesce(count_if(isnan({name})), 0)" if kind == "double" else "0"
        _, rows = duck_rows(
            folder,
            f"SELECT _source_file, '{name}', count(*), count(*) - count({name}), {nan}, count(DISTINCT {name}), "
            f"min({number})::DOUBLE, max({number})::DOUBLE, min({time})::TIMESTAMP, max({time})::TIMESTAMP "
            "FROM trip_records GROUP BY 1",
        )
        expected |= {tuple(row[:2]): row[2:] for row in normalised(rows)}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        got = found[key]
        assert got[:3] + got[4:] == row[:3] + row[4:], key
        assert abs(got[3] - row[3]) <= max(1, 0.1 * row[3]) * (row[3] > 0), key
