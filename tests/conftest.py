import csv
import os
from pathlib import Path

import pytest

from hailgrid.session import build_session, local_settings
from hailgrid.sources.exports import TRIP_COLUMNS
from tests.building import MIDNIGHT_MS, exported, trip, write_edge_case_data
from tests.observing import using_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **local_settings(cores=8),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone, so use one far from UTC with daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles span multiple partitions, as large ones do."""
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def csv_files(tmp_path) -> tuple[str, str]:
    """Write synthetic trip and weather CSV files and return their paths.

    The trip file has 300 trips, a repeated header and an empty row, with its columns reversed.
    """
    rows = [
        exported(trip(pickup_epoch=MIDNIGHT_MS + n * 7919 % 300 * 1000))
        for n in range(300)
    ]
    rows[0][-1] = 'late, said "sorry"\\'
    trips_path = tmp_path / "trips.csv"
    weather_path = tmp_path / "weather.csv"
    with trips_path.open("w", newline="") as file:
        csv_rows = (
            TRIP_COLUMNS,
            *rows,
            [name.upper() for name in TRIP_COLUMNS],
            [None] * 11,
        )
        csv.writer(file).writerows(row[::-1] for row in csv_rows)
    weather_path.write_text(
        "date,TimeEST,Extra,TemperatureF,Dew PointF,Humidity,Wind SpeedMPH,Conditions\n"
        "2024-03-25,1:51 AM,x,41.5,30,64%,Calm,Light Rain\n"
    )
    return str(trips_path), str(weather_path)
