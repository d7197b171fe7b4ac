from starling.operators.clean import clean_table
from starling.schemas import schema
from starling.plans.cleaning import clean_arrivals_loose
from starling.sources.csv import read_delimited, read_demographics_text
from tests.rows import raw_arrivals


def test_comma_csv_with_blank_index_header_and_tokens(spark, tmp_path):
    path = tmp_path / "airports.csv"
    # Made-up airfield rows for the test.
    path.write_text(',ident,continent,name,elevation_ft\n'
                    '0,A1,NA,"Field, North",100.0\n'
                    '1,A2,EU,N/A,\n'
                    '2,A2,EU,N/A,\n')
    df = read_delimited(spark, str(path), keep_tokens_in=("continent",))
    assert df.columns == ["Unnamed: 0", "ident", "continent", "name", "elevation_ft"]
    rows = sorted(map(tuple, df.collect()))
    assert rows[0] == ("0", "A1", "NA", "Field, North", "100.0")
    assert rows[1] == ("1", "A2", "EU", None, None)
    cleaned, dropped = clean_table(df, keep=df.columns)
    # Deduplication runs before the index column goes, so rows differing only in it stay.
    assert "Unnamed: 0" in dropped and "Unnamed: 0" not in cleaned.columns and cleaned.count() == 3


def test_default_tokens_erase_na_without_the_exemption(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text("continent\nNA\nEU\n")
    assert [r[0] for r in read_delimited(spark, str(path)).collect()] == [None, "EU"]


def test_semicolon_csv_with_spaced_headers_and_declared_types(spark, tmp_path):
    path = tmp_path / "demo.csv"
    # Made-up city rows for the test.
    path.write_text("City;Median Age;Foreign-born;Count\nA;33.5;5000.0;10\nB;nan;;x\n")
    declared = schema("City string, Median Age double, Foreign-born bigint, Count bigint")
    rows = read_delimited(spark, str(path), sep=";", declared=declared).orderBy("City").collect()
    assert [tuple(r) for r in rows] == [("A", 33.5, 5000, 10), ("B", None, None, None)]


def test_demographics_text_keeps_quoted_text_and_types_numbers(spark, tmp_path):
    path = tmp_path / "cities.csv"
    # Made-up city rows for the test.
    path.write_text('City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;'
                    'Foreign-born;Average Household Size;State Code;Race;Count\n'
                    '" A;""b""\\\nc ";Né;33.5;1.0;2.0;3;;NaN;2.5;NA;White;7\n'
                    ' x ;;;;;;;;;nY;None;\n', encoding="utf-8")
    rows = [tuple(row) for row in read_demographics_text(spark, str(path)).collect()]
    assert rows == [(' A;"b"\\\nc ', "Né", 33.5, 1.0, 2.0, 3, None, None, 2.5, None, "White", 7),
                    (" x ", None, None, None, None, None, None, None, None, "nY", None, None)]


def test_loose_cleaner_empties_sparse_columns_and_keeps_other_text(spark, tmp_path):
    nothing = dict.fromkeys(raw_arrivals(spark, [{}]).columns)
    rows = [{"cicid": float(n), "occup": "NULL", "insnum": "", "airline": "None" if n < 9 else "XA", "fltno": " a"}
            for n in range(10)]
    rows += [rows[0], nothing]  # a repeated and an empty row
    raw_arrivals(spark, rows).write.parquet(str(tmp_path / "arrivals.parquet"))
    found = sorted(clean_arrivals_loose(spark, str(tmp_path)).collect(), key=lambda row: row["cicid"])
    assert [row["cicid"] for row in found] == [float(n) for n in range(10)]
    # 11 of 12 airlines are missing
    assert {(row["occup"], row["insnum"], row["entdepu"], row["airline"], row["fltno"]) for row in found} == {
        (None, None, None, None, " a")}


def test_broken_records_are_kept_as_written(spark, tmp_path):
    # text made up for the test, with records that are too short or too long
    from starling.schemas import schema
    from starling.sources import read_with_broken_records

    (tmp_path / "a.csv").write_text('id,name,size\n1," x, ""y"" ",2.5\n2,short\n3,None,NaN\n"4\n4",NA,x\n')
    (tmp_path / "b.csv").write_text("id,name,size\n5,a,1,more\n,,\n")
    read = read_with_broken_records(spark, str(tmp_path), schema("id string, name string, size double"), multi_line=True)
    assert sorted(map(tuple, read.collect()), key=str) == sorted([
        ("1", ' x, "y" ', 2.5, None, "a.csv"), (None, None, None, "2,short", "a.csv"), ("3", None, None, None, "a.csv"),
        ("4\n4", None, None, None, "a.csv"), (None, None, None, "5,a,1,more", "b.csv"), (None, None, None, None, "b.csv")], key=str)
    assert [row["id"] for row in read.where("file_name = 'b.csv'").select("id").collect()] == [None, None]
