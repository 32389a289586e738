"""The scored table from a CSV export: fields with line breaks, spellings of null, columns by name."""

import pytest

from curbflow.plans import records
from curbflow.sources.tables import RAW_COLUMNS, MissingColumnError, read_violations_csv

# Made up for the test: an export with its columns in another order, an unknown one and awkward fields.
VALUES = {
    "violation_id": "7", "created_datetime": "2024-01-05 13:22:10+00:00", "latitude": "12.97", "longitude": "77.5", "junction_name": '"HQ1 - Fort ""A"", east\ngate "',
    "vehicle_type": " Car ", "violation_type": "\"['NO PARKING', 'PARKING NEAR ROAD CROSSING']\"", "offence_code": "['5101']", "police_station": "N/A", "center_code": "0099",
    "data_sent_to_scita": " TRUE", "hour_ist": "18.0", "weekday_num": "4", "month": "None", "weekend": "0", "peak_hour": "x", "day_of_week": "Friday"}


def _write(folder, columns, rows):
    lines = [",".join(columns)] + [",".join(row.get(c, "") for c in columns) for row in rows]
    (folder / "export.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


def test_fields_are_kept_and_nulls_understood(spark, tmp_path):
    columns = ["remarks", *reversed(RAW_COLUMNS)]
    plain = VALUES | {"violation_id": "8", "junction_name": "nan", "data_sent_to_scita": "1", "hour_ist": "8.5"}
    path = _write(tmp_path, columns, [VALUES | {"remarks": '"two\nlines"'}, plain, plain])
    rows = sorted(records.scored_from_csv(spark, path, str(tmp_path / "scored")).collect())
    assert [r["violation_id"] for r in rows] == [7, 8, 8]
    first, second = rows[0], rows[1]
    assert first["junction_name"] == 'HQ1 - Fort "A", east\ngate ' and second["junction_name"] == "No Junction"
    assert first["violation_types"] == ["NO PARKING", "PARKING NEAR ROAD CROSSING"] and first["near_crossing"] == 1
    assert (first["police_station"], first["center_code"], first["month"], first["peak_hour"]) == (None, "0099", None, None)
    assert (first["hour_ist"], second["hour_ist"]) == (18, None)
    assert (first["validated"], second["validated"]) == (False, True)


def test_missing_columns_are_named(spark, tmp_path):
    path = _write(tmp_path, [c for c in RAW_COLUMNS if c not in ("latitude", "month")], [VALUES])
    with pytest.raises(MissingColumnError, match="latitude, month"):
        read_violations_csv(spark, path)
