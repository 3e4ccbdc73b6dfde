"""Queries whose result SQL cannot state exactly: zone text forms (full Unicode
case mapping) and the sketch-based approximate profiles."""

from __future__ import annotations

import os

import pandas as pd

from fareflow.plans import expressions as ex


def _expected_text_forms(zones: pd.DataFrame) -> list[tuple]:
    rows = []
    for loc, zone, borough in zip(zones["LocationID"], zones["Zone"], zones["Borough"]):
        loc = None if pd.isna(loc) else int(loc)
        zone = None if zone is None or (isinstance(zone, float) and pd.isna(zone)) else zone
        borough = None if borough is None or (isinstance(borough, float) and pd.isna(borough)) \
            else borough
        label = "".join(p for p in (zone, " - ", borough) if p is not None)
        strict = None if zone is None or borough is None else f"{zone} - {borough}"
        rows.append((loc, zone,
                     None if zone is None else zone.upper(),
                     None if zone is None else zone.lower(),
                     label, strict,
                     None if zone is None else zone[:3],
                     None if zone is None else len(zone),
                     None if zone is None else zone.strip(" ")))
    return rows


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_zone_text_forms_match_python_string_rules(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        zones = pd.read_parquet(os.path.join(data_dir, "zone_lookup.parquet"))
        got = [tuple(r) for r in ex.run_zone_text_forms(spark, data_dir).collect()]
        assert sorted(got, key=_key) == sorted(_expected_text_forms(zones), key=_key)


def test_zone_text_forms_edge_rows(spark):
    # Made-up zone rows exercising NULLs, a sharp s, a no-break space and padding.
    rows = [(1, "Straße", "Queens"), (2, None, "Queens"), (3, "  Pad  ", None),
            (4, "Æble øst", "Bronx")]
    zones = spark.createDataFrame(rows, "LocationID bigint, Zone string, Borough string")
    got = {r.location_id: r for r in ex.zone_text_forms(zones).collect()}
    assert got[1].upper_name == "STRASSE" and got[1].name_length == 6
    assert got[2].label == " - Queens" and got[2].strict_label is None
    assert got[2].upper_name is None and got[2].name_length is None
    assert got[3].trimmed_name == "Pad " and got[3].label == "  Pad   - "
    assert got[4].lower_name == "æble øst" and got[4].name_prefix == "Æbl"
