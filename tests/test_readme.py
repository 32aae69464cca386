"""Verify that the examples in the README and guides work as written."""

import re
from decimal import Decimal
from pathlib import Path

import pytest

from tests.helpers import assert_rows_equal


def test_readme_example(spark, tmp_path, warehouse):
    [example] = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    (tmp_path / "sales_202406_1.csv").write_bytes(
        b"period;amount;currency\r\n202406;1.5;\r\n202406;x;\r\n"
    )
    for _ in range(2):
        exec(
            example,
            {"spark": spark, "root": warehouse.root, "drop_folder": str(tmp_path)},
        )
    assert_rows_equal(
        warehouse.table("mart.totals").read(), [(202406, Decimal("1.5000"))]
    )
    assert warehouse.rejects().count() == 2


@pytest.mark.parametrize(
    ("guide", "table", "expected"),
    [("tables.md", "sales", [(5, 1), (7, 1)]), ("sql.md", "mart.totals", [(2, 7)])],
)
def test_guide_example(spark, tmp_path, warehouse, guide, table, expected):
    [example] = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "docs" / guide).read_text(),
        re.DOTALL,
    )
    sales_df = spark.sql("VALUES (5, 1), (7, 2), (-1, 2) AS v(amount, region)")
    sales_df.write.parquet(folder := str(tmp_path / "sales"), partitionBy="region")
    exec(example, {"spark": spark, "root": warehouse.root, "existing_folder": folder})
    assert_rows_equal(warehouse.table(table).read(), expected)
