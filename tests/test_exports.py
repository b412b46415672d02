"""Header gate and typed parsing of CSV export lines."""

from aerotrail.sources import exports

# made-up export files for the test, with the awkward lines the ingestion must handle
FILES = {
    "exports/flights/2022-01-01/ok.csv": [
        "\ufeffpassengerId,flightId,from,to,date\r",
        '1,10,"Paris, FR",UK,2022-01-01\r',
        "abc123,11,uk,US,2022-1-5\r",
        "2,,FR,US,2022-01-02\r",
        "3,12,FR\r",
        "\r",
        "99999999999999999999,13,FR,US,2022-01-03\r",
        "-4,14,FR,US,2022-01-04,extra\r",
    ],
    "exports/flights/2022-01-02/swapped.csv": ["flightId,passengerId,from,to,date", "10,1,FR,US,2022-01-01"],
    "exports/flights/2022-01-03/gate.csv": ["passengerId,flightId,from,to,date,gate", "1,10,FR,US,2022-01-01,A1"],
    "exports/flights/2022-01-04/lower.csv": ["passengerid,flightid,from,to,date", "5,15,FR,US,2022-01-05"],
    "exports/passengers/2022-01-01/p.csv": ["passengerId,firstName,lastName", '7,"Lee, Jr",Ann', "n/a,Bo,Chan", ""],
    "exports/passengers/2022-01-02/swapped.csv": ["passengerId,lastName,firstName", "8,Tan,Kent"],
}


def lines(spark):
    rows = [(f, i + 1, text) for f, texts in FILES.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_header_check(spark):
    got = {r.file_name: (r.kind, r.accepted, r.data_lines) for r in exports.csv_header_check(lines(spark)).collect()}
    assert got == {
        "exports/flights/2022-01-01/ok.csv": ("flights", True, 6),
        "exports/flights/2022-01-02/swapped.csv": ("flights", False, 1),
        "exports/flights/2022-01-03/gate.csv": ("flights", False, 1),
        "exports/flights/2022-01-04/lower.csv": ("flights", True, 1),
        "exports/passengers/2022-01-01/p.csv": ("passengers", True, 2),
        "exports/passengers/2022-01-02/swapped.csv": ("passengers", False, 1),
    }
    header = [r.header for r in exports.csv_header_check(lines(spark)).collect() if r.file_name.endswith("ok.csv")]
    assert header == ["passengerId,flightId,from,to,date"]


def test_flight_rows(spark):
    got = sorted(tuple(r) for r in exports.parse_exports(lines(spark), "flights").collect())
    ok, low = "exports/flights/2022-01-01/ok.csv", "exports/flights/2022-01-04/lower.csv"
    assert got == [
        (ok, 2, 1, 10, "Paris, FR", "UK", "2022-01-01"),
        (ok, 3, None, 11, "uk", "US", "2022-1-5"),
        (ok, 4, 2, None, "FR", "US", "2022-01-02"),
        (ok, 5, 3, 12, "FR", None, None),
        (ok, 7, None, 13, "FR", "US", "2022-01-03"),
        (ok, 8, -4, 14, "FR", "US", "2022-01-04"),
        (low, 2, 5, 15, "FR", "US", "2022-01-05"),
    ]


def test_passenger_rows_and_rejections(spark):
    got = sorted(tuple(r) for r in exports.parse_exports(lines(spark), "passengers").collect())
    p = "exports/passengers/2022-01-01/p.csv"
    assert got == [(p, 2, 7, "Lee, Jr", "Ann"), (p, 3, None, "Bo", "Chan")]
    rejected = {r.file_name for r in exports.rejected_files(lines(spark), "passengers").collect()}
    assert rejected == {"exports/passengers/2022-01-02/swapped.csv"}
    try:
        exports.require_accepted(lines(spark), "flights")
    except ValueError as err:
        assert "swapped.csv" in str(err) and "gate.csv" in str(err)
    else:
        raise AssertionError("rejected files must fail the load")


def test_ingestion_lists_every_rejected_file(spark, tmp_path):
    many = [(f"exports/flights/{i}/bad.csv", 1, f"bad{i}") for i in range(1200)]
    rows = lines(spark).union(spark.createDataFrame(many, "file_name string, line_no long, line string"))
    got = exports.ingest(rows, "flights", str(tmp_path / "rejected"))
    assert got.select("file_name").distinct().count() == 2
    listed = {r.file_name: r.header for r in spark.read.parquet(str(tmp_path / "rejected")).collect()}
    assert len(listed) == 1202
    assert listed["exports/flights/7/bad.csv"] == "bad7"
    assert listed["exports/flights/2022-01-02/swapped.csv"] == "flightId,passengerId,from,to,date"
