from pyspark.sql import functions as F

from inplay import presets
from inplay.functions.text import parse_decimal
from inplay.operators import cleaning
from inplay.sources.html_tables import TABLE_ID, parse_results_table
from inplay.sources.snapshots import write_csv
from inplay.streaming.jobs import table_stream


def test_decimals_between_any_white_space(spark):
    cells = {"  1.5\xa0\n": 1.5, "-.5e1": -5.0, "7.": 7.0, "1e999": None, "-1e999": None, "NaN": None,
             "Infinity": None, "1d": None, "1 2": None, "": None, None: None}
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r.c: r.x for r in rows.select("c", parse_decimal(F.col("c")).alias("x")).collect()} == cells


def test_self_closed_cells_keep_their_place():
    page = (f'<table id="{TABLE_ID}"><thead><tr><th>a</th><th>b</th></tr></thead>'
            "<tbody><tr><td/><td>x</td></tr></tbody></table>")
    headers, rows, error = parse_results_table(page)
    assert (headers, [[c.strip() for c in r] for r in rows], error) == (["a", "b"], [["", "x"]], None)


def test_row_with_only_a_dropped_column_is_not_empty(spark):
    moved = presets.MOVEMENT_COLUMNS[0]
    rows = spark.createDataFrame([("2024", "x", None), ("2024", " ", "3.1"), ("2024", None, "")],
                                 f"season string, name string, `{moved}` string")
    cleaned = cleaning.clean_table(rows)
    assert cleaned.columns == ["season", "name"]
    assert sorted((r["name"] for r in cleaned.collect()), key=str) == [None, "x"]


def test_csv_keeps_outer_spaces_and_words_for_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(" Slider ", 1.5), ("None", None), ('a "b", c', 2.0)], "kind string, speed double")
    write_csv(rows, f"{tmp_path}/csv")
    back = spark.read.schema(rows.schema).option("header", True).option("escape", '"').csv(f"{tmp_path}/csv")
    assert set(map(tuple, back.collect())) == set(map(tuple, rows.collect()))


def test_stream_reads_folders_of_part_files_and_later_ones(spark, tmp_path):
    table, seen = f"{tmp_path}/in/events.parquet", f"{tmp_path}/out"

    def run():
        (table_stream(spark, f"{tmp_path}/in", "events").writeStream.format("parquet")
         .option("checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start(seen)
         .awaitTermination())
        return spark.read.parquet(seen).count()

    spark.range(10).repartition(3).write.parquet(table)
    assert run() == 10
    spark.range(5).write.mode("append").parquet(table)
    assert run() == 15
