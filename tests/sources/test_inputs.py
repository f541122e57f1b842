import pytest

from tests.support.compare import assert_same_table, collect_sorted_rows, settings
from tillhouse.execution import create_local_df
from tillhouse.sources.inputs import (
    RAW_REGIONS,
    STORE_DAY_UPDATES,
    STORE_LINES,
    read_input,
)


@pytest.mark.parametrize("extension", ["orc", "csv", "json"])
def test_all_file_formats_return_same_rows(spark, odd_chain, tmp_path, extension):
    df = read_input(spark, odd_chain, STORE_DAY_UPDATES)
    df.write.save(
        str(tmp_path / f"store_day_updates.{extension}"), extension, header=True
    )
    assert_same_table(read_input(spark, str(tmp_path), STORE_DAY_UPDATES), df)


# Synthetic files: one with text in a numeric column, one with reordered columns.
@pytest.mark.parametrize(
    "text",
    [
        "region,population,avg_income\nA,many,1\n",
        "region,avg_income,population\nA,1,2\n",
    ],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "raw_regions.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_input(spark, str(tmp_path), RAW_REGIONS).collect()


def test_text_lines_are_numbered_in_read_order_across_files_and_splits(spark, tmp_path):
    (tmp_path / "store_lines.txt").mkdir()
    files = {
        name: [f"{name} {n}" for n in range(size)]
        for name, size in [("a", 50), ("b", 900)]
    }
    for name, lines in files.items():
        (tmp_path / "store_lines.txt" / name).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_sorted_rows(read_input(spark, str(tmp_path), STORE_LINES))
    assert actual == [
        (n, line[0], line) for n, line in enumerate(files["a"] + files["b"], 1)
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_regions"):
        read_input(spark, str(tmp_path), RAW_REGIONS)


def test_amounts_round_to_cents_half_away_from_zero(spark):
    schema = "region string, population string, avg_income string"
    df = create_local_df(spark, [("a", "1", "0.125"), ("b", "2", "-0.125")], schema)
    assert [str(row[2]) for row in collect_sorted_rows(RAW_REGIONS.conform(df))] == [
        "0.13",
        "-0.13",
    ]
