"""Quality checks, file inventories and zone CSV parsing against reference SQL."""

import pytest

from tests.oracle import assert_matches, duck
from tripkit.plans import files, quality, zone_csv

CASES = [
    (quality, "duplicate_trips", quality.DUPLICATE_TRIPS_SQL),
    (quality, "deduplicated_trips", quality.DEDUPLICATED_TRIPS_SQL),
    (quality, "trip_validation_counts", quality.TRIP_VALIDATION_COUNTS_SQL),
    (quality, "trip_quality_split", quality.TRIP_QUALITY_SPLIT_SQL),
    (quality, "zone_lookup_check", quality.ZONE_LOOKUP_CHECK_SQL),
    (files, "scan_selected_months", files.SCAN_SELECTED_MONTHS_SQL),
    (files, "source_file_inventory", files.SOURCE_FILE_INVENTORY_SQL),
    (files, "out_of_month_rows", files.OUT_OF_MONTH_ROWS_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf_small, mod, name, sql):
    assert_matches(getattr(mod, name)(spark, sf_small), sf_small, sql)


def test_quality_split_tables_together_are_the_input(spark, sf_small):
    from collections import Counter

    from tripkit.config import new_work_dir
    from tripkit.operators.quality import label_failures, read_quality_split, write_quality_split

    yellow = spark.read.parquet(f"{sf_small}/yellow_trips.parquet")
    root = f"{new_work_dir(spark, 'split-test')}/trips"
    labelled = label_failures(yellow)
    write_quality_split(labelled, root)
    clean, quarantined = read_quality_split(spark, root, labelled.schema)
    assert "reason" not in clean.columns
    both = Counter(tuple(r) for r in clean.collect()) + Counter(
        tuple(r) for r in quarantined.drop("reason").select(*clean.columns).collect())
    assert both == Counter(tuple(r) for r in yellow.select(*clean.columns).collect())


def test_quality_split_is_whole(spark, sf_small):
    q = quality.trip_quality_split(spark, sf_small).count()
    clean, _ = duck(sf_small, "SELECT COUNT(*) FROM yellow_trips WHERE trip_distance > 0.1 AND fare_amount > 2 "
                               "AND epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT > 60")
    total, _ = duck(sf_small, "SELECT COUNT(*) FROM yellow_trips")
    assert q + clean[0][0] <= total[0][0]
    assert q > 0


def test_lenient_fixture_lines(spark):
    from tripkit.sources.zone_csv import parse_lines

    lines = spark.createDataFrame(
        [("f", 1, "a,b,c,d"), ("f", 2, '1, A ,"x, y",k'), ("f", 3, "2,B"), ("f", 4, "3,C,z,k,extra"),
         ("f", 5, '4,,"",N/A'), ("f", 6, "")],
        "file_name string, line_no bigint, line string",
    )
    got = [tuple(r)[1:] for r in parse_lines(lines, names=("a", "b", "c", "d")).orderBy("line_no").collect()]
    assert got == [
        (2, "1", "A", "x, y", "k"),
        (3, "2", "B", None, None),
        (4, "3", "C", "z", "k"),
        (5, "4", None, None, "N/A"),
    ]


def test_zone_csv_queries(spark, sf_small):
    lenient = zone_csv.zone_csv_lenient(spark, sf_small)
    n_lines, _ = duck(sf_small, "SELECT COUNT(*) FROM zone_csv_lines WHERE line_no > 1 AND trim(line) <> ''")
    assert lenient.count() == n_lines[0][0]
    assert lenient.columns == ["file_name", "line_no", "LocationID", "Borough", "Zone", "service_zone"]
    pos = zone_csv.zone_csv_positional(spark, sf_small)
    assert pos.columns == ["line_no", "c1", "c2", "c3", "c4"]
    loaded = zone_csv.load_zone_csv(spark, sf_small)
    assert dict(loaded.dtypes)["LocationID"] == "bigint"
    assert loaded.count() == pos.count()
    row = loaded.filter("LocationID = 999").collect()
    assert row and row[0]["Zone"] == "Pier 9, Lower Deck (Seasonal Ferry Stop)"
    inferred = zone_csv.zone_csv_inferred(spark, sf_small)
    assert inferred.columns[:4] == ["LocationID", "Borough", "Zone", "service_zone"]
    assert inferred.count() >= loaded.count()


def _reference_fields(line, n=4):
    """Split one CSV line by the rules, character by character (the slow, obvious way)."""
    out, i, size = [], 0, len(line)
    while True:
        while i < size and line[i] in " \t":
            i += 1
        if i < size and line[i] == '"':
            i += 1
            chars = []
            while i < size:
                if line[i] == '"':
                    if i + 1 < size and line[i + 1] == '"':
                        chars.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                chars.append(line[i])
                i += 1
            while i < size and line[i] != ",":
                i += 1
            value = "".join(chars)
        else:
            j = line.find(",", i)
            j = size if j == -1 else j
            value = line[i:j].strip(" \t")
            i = j
        out.append(value if value != "" else None)
        if i >= size:
            break
        i += 1
    return (out + [None] * n)[:n]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lenient_parse_matches_reference_tokenizer(spark, data_root, folder):
    import os

    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        pytest.skip("tables absent")
    lines = spark.read.parquet(f"{data}/zone_csv_lines.parquet").collect()
    expected = sorted(
        (r["file_name"], r["line_no"], *_reference_fields(r["line"]))
        for r in lines if r["line_no"] > 1 and r["line"].strip() != ""
    )
    got = sorted(tuple(r) for r in zone_csv.zone_csv_lenient(spark, data).collect())
    assert got == expected


def test_a_stray_quote_costs_no_other_line(spark):
    from tripkit.sources.zone_csv import parse_lines

    # Made-up lookup lines; one has a quote inside a field, another never closes its own.
    rows = [(1, "id,b,zone,sz"), (2, '6,East,5" Pipe,Core'), (3, '7,North,"Long'), (4, "8,West,Flat,Core")]
    lines = spark.createDataFrame([("a.csv", *r) for r in rows], "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in parse_lines(lines, names=("id", "b", "zone", "sz")).collect()}
    assert [got[n]["id"] for n in (2, 3, 4)] == ["6", "7", "8"]
    assert got[2]["zone"] == '5" Pipe' and got[2]["sz"] == "Core"


def test_quality_split_replaces_an_earlier_one(spark):
    from tripkit.operators.quality import read_quality_split, write_quality_split
    from tripkit.config import new_work_dir

    root = f"{new_work_dir(spark, 'split-test')}/trips"
    layout = "id bigint, reason string"
    write_quality_split(spark.createDataFrame([(1, None), (2, "fare")], layout), root)
    clean_only = spark.createDataFrame([(3, None)], layout)
    write_quality_split(clean_only, root)
    clean, quarantined = read_quality_split(spark, root, clean_only.schema)
    assert [r.id for r in clean.collect()] == [3]
    assert quarantined.collect() == []
