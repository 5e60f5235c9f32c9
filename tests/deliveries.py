"""Source file builders for the ingestion tests. All content, valid or corrupt, is synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

TRIP_HEADER = b"started_at,ended_at,start_station_name"

CRASH = {
    "CRASH DATE": "09/21/2021",
    "CRASH TIME": "9:35",
    "BOROUGH": "BROOKLYN",
    "ZIP CODE": "07302",
    "LATITUDE": "40.75",
    "LONGITUDE": "-73.99",
    "LOCATION": "(40.75,\n-73.99)",
    "ON STREET NAME": 'ELM "A" ST  ',
    "NUMBER OF CYCLIST INJURED": "1",
    "NUMBER OF CYCLIST KILLED": "0",
    "CONTRIBUTING FACTOR VEHICLE 1": "Unspecified",
    "VEHICLE TYPE CODE 1": "",
    "COLLISION_ID": "1",
}


def trip_csv(num_trips: int, station: str = "Elm St") -> bytes:
    """Build a CSV of ten-minute trips."""
    line = f"2021-06-07 12:00:00,2021-06-07 12:10:00,{station}\n".encode()
    return TRIP_HEADER + b"\n" + line * num_trips


def collision_csv(
    row_overrides: Iterable[Mapping],
    headers: Sequence[str] = tuple(CRASH),
    line_end: str = "\n",
) -> bytes:
    """Build an export page with one ``CRASH`` row per set of field overrides."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, headers, extrasaction="ignore", lineterminator=line_end
    )
    writer.writeheader()
    writer.writerows({**CRASH, **overrides} for overrides in row_overrides)
    return buffer.getvalue().encode()


def make_zip(
    entries: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in entries.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def write_files(directory: Path, files: Mapping[str, bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)
