"""Tests for culture-specific number and date parsing in regional lists."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

import loadwright as lw
from loadwright.control_tables import LIST_FIELDS_SCHEMA, LIST_ITEMS_SCHEMA
from loadwright.functions.cultures import (
    CULTURES,
    find_culture,
    parse_local_number,
    parse_local_time,
)
from loadwright.jobs.lists.reading import consolidate_postings
from tests.helpers import assert_rows_equal, collect_log_events, make_dataframe

NUMBER_CASES = {
    "fr-FR": {
        "1,5": 1.5,
        "-1\xa0234\u202f567,50": -1234567.5,
        " 1 000 ": 1000.0,
        "1.5": None,
        "1,000,5": None,
    },
    "de-CH": {"-1'234.5": -1234.5, "1’000": 1000.0, "1,5": None, "12'34": None},
    "NL-nl": {
        "1.234": 1234.0,
        "1.5": None,
        "1,5e2": 150.0,
        "1,000.000": None,
        "−2": -2.0,
    },
    "en-US": {
        "1,234.5": 1234.5,
        "1,5": None,
        "1234,567": None,
        "1,2345": None,
        "1e999": None,
        "": None,
    },
    "en-IN": {"12,34,567.5": 1234567.5},
    "HU-hu": {"1 234\xa0567,5": 1234567.5, "1.5": None},
    "el-GR": {"-1.234,5": -1234.5},
}
TIMESTAMP_CASES = {
    "en-US": {
        "3/10/2024 2:30:00 AM": datetime(2024, 3, 10, 2, 30),
        "1/2/2024 12:05 am": datetime(2024, 1, 2, 0, 5),
        "1/2/2024, 12:05:59\u202fPM": datetime(2024, 1, 2, 12, 5, 59),
        "2024-01-02T03:04:05Z": datetime(2024, 1, 2, 3, 4, 5),
        **dict.fromkeys(
            ["13/1/2024", "1/2/2024 13:00 PM", "1/2/24", "1.2.2024", "1/2/0000"]
        ),
    },
    "fr-FR": {
        "29/02/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            ["29/02/2023", "1/2/2024 1:00 PM", "1/2/2024 24:00:00", "1/2/2024 23:59:60"]
        ),
    },
    "fi-FI": {"1.2.2024 9.05": datetime(2024, 2, 1, 9, 5)},
    "ja-JP": {
        "2024/1/2": datetime(2024, 1, 2),
        "2/1/2024": None,
        "2024/ 1/ 2": None,
        "2024/1/2.": None,
    },
    "hu-HU": {"2024. 03. 25. 9:05": datetime(2024, 3, 25, 9, 5), "25. 03. 2024.": None},
    "sk-SK": {"2. 3. 2024": datetime(2024, 3, 2)},
    "en-NZ": {"2/03/2024 1:00 pm": datetime(2024, 3, 2, 13)},
}


def read(spark, parse, cases):
    df = spark.createDataFrame(
        [(text, find_culture(name)) for name, text in cases], ["text", "culture"]
    )
    return [
        value for (value,) in df.select(parse(col("text"), col("culture"))).collect()
    ]


@pytest.mark.parametrize(
    ("parse", "readings"),
    [(parse_local_number, NUMBER_CASES), (parse_local_time, TIMESTAMP_CASES)],
)
def test_parses_text_by_culture_or_returns_null(spark, parse, readings):
    expected = {
        (name, text): value
        for name, cases in readings.items()
        for text, value in cases.items()
    }
    assert dict(zip(expected, read(spark, parse, expected))) == expected


def test_every_culture_parses_its_own_formats(spark):
    numbers = [
        (name, f"-1{culture.group_marks[0]}234{culture.decimal_mark}5")
        for name, culture in CULTURES.items()
    ]
    date_parts = str.maketrans({"d": "25", "m": "03", "y": "2024"})
    dates = [
        (name, culture.date_form.translate(date_parts))
        for name, culture in CULTURES.items()
    ]
    assert set(read(spark, parse_local_number, numbers)) == {-1234.5}
    assert set(read(spark, parse_local_time, dates)) == {datetime(2024, 3, 25)}


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "name", ["", "fr", "fr_FR", "fr-JP", "hu-HU-!", "th-TH", "fa-IR"]
)
def test_unknown_or_unsupported_culture_is_rejected(name):
    with pytest.raises(lw.LoadError, match=f"culture {name} "):
        find_culture(name)


def test_list_reads_and_writes_use_configured_culture(spark, warehouse):
    fields = {"field_name": "Cost", "field_type": "Number", "culture": "pt-BR"}
    warehouse.table("list_fields").append(
        make_dataframe(spark, LIST_FIELDS_SCHEMA, list_name="A", **fields)
    )
    costs = warehouse.table("costs").ensure("Cost double")

    def make_read_flow(culture, regional=False):
        return lw.Flow(
            "Read",
            lw.ListSource("A", culture=culture, regional=regional),
            lw.TableTarget("costs"),
        )

    write_flow = lw.Flow(
        "Write",
        lw.QuerySource("SELECT 1.5D AS Cost"),
        lw.ListTarget("A", culture="fr-FR"),
    )
    lw.run_tasks(
        warehouse,
        "P",
        write_flow,
        make_read_flow("FR-fr"),
        make_read_flow("en-GB"),
        make_read_flow(None, regional=True),
    )
    assert warehouse.table("list_items").read().first().field_values == [
        ("Cost", "1,5")
    ]
    assert_rows_equal(costs.read(), [(1.5,), (1.5,)])
    assert_rows_equal(warehouse.rejects().select("error_column"), [("Cost",)])
    with pytest.raises(lw.LoadError, match="culture xx-XX"):
        lw.run_tasks(warehouse, "P", make_read_flow("xx-XX"))


def test_consolidation_parses_each_list_with_its_own_culture(
    spark, warehouse, work_dir, tmp_path
):
    shared_values = [("amount_text", "1,500"), ("posted_text", "02/03/2024")]
    values = [
        shared_values,
        shared_values,
        [("posted_text", "03/25/2024")],
        [],
        shared_values,
    ]
    items = {
        "list_name": ["America", "France", "France", "France", "Other"],
        "item_id": [*range(5)],
    }
    make_dataframe(
        spark, LIST_ITEMS_SCHEMA, field_values=values, **items
    ).write.parquet(items_dir := str(tmp_path / "items"))
    for _ in range(2):
        postings_df = consolidate_postings(
            spark, items_dir, work_dir, {"America": "EN-US", "France": "fr-fr"}
        )
    raw_values = "1,500", "02/03/2024"
    expected = [
        (0, "en-US", *raw_values, 1500.0, datetime(2024, 2, 3)),
        (1, "fr-FR", *raw_values, 1.5, datetime(2024, 3, 2)),
    ]
    assert_rows_equal(postings_df, [*expected, (3, "fr-FR", None, None, None, None)])
    rejects_df = (
        warehouse.rejects()
        .filter("queue_id = 1")
        .select("source", "line_no", "error_column", "raw_text")
    )
    assert_rows_equal(rejects_df, [("France", 2, "posted_text", "03/25/2024")])
    assert {("Consolidate", 1, 4), ("Consolidate", 4, 3)} <= set(
        collect_log_events(warehouse)
    )
