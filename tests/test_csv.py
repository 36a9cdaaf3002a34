"""Round-trip tests for CSV exports."""

import gzip
from datetime import date, datetime

import pytest

from tests.support import collect_sorted_rows, write_shop_tables
from winback.operators.coercion import drop_internal_columns
from winback.operators.extract import build_extract
from winback.plans.extract import export_extract
from winback.plans.warehouse import tables_csv_export
from winback.runtime import create_local_dataframe
from winback.sources.csv_files import (
    ExtractError,
    read_csv,
    read_extract_csv,
    write_csv,
)
from winback.sources.schemas import CORE_TABLES, EXTRACT_COLUMNS
from winback.sources.shop import Shop

# Synthetic strings that cover edge cases in CSV writing and parsing.
SPECIAL_CHARACTER_TEXTS = [
    '"',
    '""',
    '","',
    "\\",
    '\\"',
    'a\\",b',
    ",",
    "\n",
    "a\r\nb",
    "a\rb",
    "\r",
    "a\n",
]
SPECIAL_CHARACTER_TEXTS += [
    " ",
    "\t",
    ' "a" ',
    "#comment",
    "null",
    "NaN",
    "\\N",
    "\ufeffmark",
    "\0",
    "a\0b",
]
SPECIAL_CHARACTER_TEXTS += ["text", "\u2028", "特価 🌿", "long " * 5000, None]


def test_special_characters_and_extreme_dates_round_trip(spark, tmp_path):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime.max,
        datetime(1582, 10, 10),
        None,
    ]
    dates = [date.min, date.max, None]
    rows = [
        (text, timestamps[n % 4], dates[n % 3], text)
        for n, text in enumerate(SPECIAL_CHARACTER_TEXTS)
    ]
    rows.append((None, None, None, None))
    source_df = create_local_dataframe(
        spark, rows, "text string, moment timestamp_ntz, day date, again string"
    )
    write_csv(source_df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out"), source_df.schema)
    ) == collect_sorted_rows(source_df)


def test_all_exported_tables_round_trip(spark, awkward_shop, tmp_path):
    tables_csv_export(spark, awkward_shop, output_dir=str(tmp_path))
    for spec in CORE_TABLES:
        source_df = drop_internal_columns(
            Shop.from_folder(spark, awkward_shop).read(spec)
        )
        exported_df = read_csv(spark, str(tmp_path / spec.name), source_df.schema)
        assert collect_sorted_rows(exported_df) == collect_sorted_rows(
            source_df.replace("", None)
        ), spec.name


def test_export_overwrites_only_its_own_directories(spark, tmp_path):
    output_dir = tmp_path / "export"
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("not ours")
    for ids in ([1, 2, 3], [4]):
        data_dir = write_shop_tables(
            tmp_path / f"{ids[0]}", customers=[{"customer_id": n} for n in ids]
        )
        stats_df = tables_csv_export(spark, data_dir, output_dir=str(output_dir))
    assert set(collect_sorted_rows(stats_df, "table_name", "row_count")) == {
        ("customers", 1)
    }
    assert sorted(entry.name for entry in output_dir.glob("[a-z]*")) == [
        "customers",
        "notes.txt",
    ]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError, match="will not be replaced"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_extract_round_trips(spark, awkward_shop):
    shop = Shop.from_folder(spark, awkward_shop)
    assert collect_sorted_rows(
        read_extract_csv(spark, export_extract(shop))
    ) == collect_sorted_rows(build_extract(shop))


def test_order_items_join_prices_only_for_catalog_products(
    spark, as_if_large, tmp_path
):
    # Product 1 is duplicated, 2 has no price, and 3 has a price but is missing from the catalog.
    data_dir = write_shop_tables(
        tmp_path,
        customers=[{"customer_id": 1}, {"customer_id": 2}],
        customer_orders=[
            {"order_id": order_id, "customer_id": 1}
            for order_id in ("full", "no lines")
        ],
        order_items=[
            {"order_id": "full", "product_id": n, "quantity": n}
            for n in (1, 2, 3, None)
        ],
        products=[{"product_id": n, "category": "toys"} for n in (1, 1, 2, None)],
        product_pricing=[
            {"product_id": n, "pricing_strategy": "list"} for n in (1, 1, 3, None)
        ],
    )
    extract_df = read_extract_csv(
        spark, export_extract(Shop.from_folder(spark, data_dir))
    )
    assert collect_sorted_rows(
        extract_df, "order_id", "quantity", "category", "pricing_strategy"
    ) == [
        (None, None, None, None),
        ("full", None, None, None),
        *[("full", 1, "toys", "list")] * 4,
        ("full", 2, "toys", None),
        ("full", 3, None, None),
        ("no lines", None, None, None),
    ]


def test_extract_is_gzip_compressed(spark, tmp_path):
    data_dir = write_shop_tables(
        tmp_path / "shop",
        customers=[{"customer_id": 1}],
        customer_orders=[{"order_id": f"{n}", "customer_id": 1} for n in range(500)],
        order_items=[{"order_id": f"{n}", "product_id": 1} for n in range(500)],
        products=[{"product_id": 1}],
        product_pricing=[{"product_id": 1, "price": f"{n}.50"} for n in range(8)],
    )
    export_extract(Shop.from_folder(spark, data_dir), str(tmp_path))
    compressed_parts = [
        file.read_bytes() for file in tmp_path.glob("master_extract_csv/part-*")
    ]
    csv_parts = [gzip.decompress(content).decode() for content in compressed_parts]
    assert {text.splitlines()[0] for text in csv_parts} == {",".join(EXTRACT_COLUMNS)}
    assert sum(len(text.splitlines()) - 1 for text in csv_parts) == 500 * 8
    assert sum(map(len, compressed_parts)) < sum(map(len, csv_parts)) / 4


def test_reads_extract_with_crlf_line_endings(spark, tmp_path):
    lines = [",".join(EXTRACT_COLUMNS), "7" + "," * 22 + "2024-01-31", ""]
    (tmp_path / "extract.csv").write_bytes("\r\n".join(lines).encode())
    extract_df = read_extract_csv(spark, str(tmp_path / "extract.csv"))
    assert collect_sorted_rows(extract_df, "customer_id", "promotion_end_date") == [
        (7, date(2024, 1, 31))
    ]


def test_missing_extract_raises_extract_error(spark, tmp_path):
    for path in (tmp_path / "nowhere", tmp_path):
        with pytest.raises(ExtractError, match="no master extract"):
            read_extract_csv(spark, str(path))


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    "content",
    [
        "some,other,file\n1,2,3\n",
        ",".join(EXTRACT_COLUMNS) + "\nnot a number" + "," * 22,
    ],
)
def test_malformed_extract_raises_extract_error(spark, tmp_path, content):
    (tmp_path / "extract.csv").write_text(content)
    with pytest.raises(ExtractError, match="cannot be read"):
        read_extract_csv(spark, str(tmp_path / "extract.csv"))
