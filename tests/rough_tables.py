"""Build a small copy of the home tables with synthetic edge cases injected for testing."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lintel.plans.homes import TABLES

EDGE_CASE_TEXTS = [
    "",
    " ",
    "0",
    "NA",
    "None",
    "!first",
    "back\\slash'",
    '"',
    'say "hi", twice',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "#note",
    "${spark.app.name}",
    "￮",
    "\U0001f3e0",
]

# CSV lines covering every error type, under a quoted header with a reordered subset of columns.
EDGE_CASE_CSV_LINES = [
    '"lot_area",neighborhood,id,"mo_sold"\r',
    "1e3,plain,900001,+7",
    '.5,"a ""b"", c",900002,007\r',
    "5.,None,900003,NA",
    '"","",900004,""',
    "-0, padded ,9223372036854775807,N/A",
    "1,repeat,900001,1",
    "x,bad first copy,900005,1",
    "2,good second copy,900005,1",
    "",
    "\r",
    "\r\r",
    '1,"open,900006,1',
    '1,in"side,900007,1',
    '1,"closed"early,900008,1',
    "1,short,900009",
    "1,long,900010,1,",
    "1e999,infinite,900011,1",
    "Infinity,word,900012,1",
    " 1,blank,900013,1",
    "1d,suffix,900014,1",
    "0x10,hex,900015,1",
    "1,fraction,900016,1.0",
    "1,too large,900017,2147483648",
    "1,too large,9223372036854775808,1",
    "1,other digits,900018,٣",
    "1,two returns,900019,1\r\r",
    "1,no id,null,1",
    '"lot_area",neighborhood,id,"mo_sold"',
    '1,"' + 'long "" text, ' * 5000 + '",900020,1',
]


def write(source_dir: str, target_dir: Path) -> str:
    """Write the tables with injected edge cases to `target_dir` as Parquet and return its path."""
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in TABLES}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    rows["homes_train"], rows["homes_score"] = (
        rows["homes_train"][:300],
        rows["homes_score"][:120],
    )
    _add_home_edge_cases(rows["homes_train"], rows["homes_score"])
    _add_feed_edge_cases(rows["home_feed"])
    edge_case_files = {
        90: EDGE_CASE_CSV_LINES,
        91: ["id,sale_price"],
        92: ["sale_price,id", "5,900001"],
    }
    for file_id, lines in edge_case_files.items():
        rows["home_csv_lines"] += [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ]
    for name, table in tables.items():
        output_table = pa.Table.from_pylist(rows[name][::-1], table.schema)
        column_order = output_table.column_names[:: -1 if name == "homes_score" else 1]
        pq.write_table(
            output_table.select(column_order), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _add_home_edge_cases(train_rows: list[dict], score_rows: list[dict]) -> None:
    for index, home in enumerate(train_rows + score_rows):
        # Degenerate columns: all missing, constant, only two non-null values, and constant wherever
        # another column is non-null.
        home.update(
            electrical=None,
            utilities=None,
            misc_val=math.nan if index % 2 else None,
            kitchens=0.1,
        )
        home.update(
            pool_area={20: 5.0, 21: 7.0}.get(index),
            deck_sf=float(index) if index % 3 else None,
        )
        home.update(
            half_bath=0.3 if index % 3 else float(index),
            elevation_ft=1e6 + index % 17 / 8,
        )
    areas_and_prices = [
        (4001.0, 299999.0),
        (4000.0, 100000.0),
        (4001.0, 300000.0),
        (math.nan, 100000.0),
        (None, 100000.0),
        (5000.0, math.nan),
        (5000.0, None),
        (1500.0, -1.0),
        (1500.0, -7.0),
    ]
    for home, (area, price) in zip(train_rows, areas_and_prices):
        home.update(gr_liv_area=area, sale_price=price)
    for home, text in zip(train_rows[30:] + score_rows, EDGE_CASE_TEXTS):
        home.update(roof_style=text, neighborhood=text, fence=text, sale_condition=text)
    for home, area in zip(train_rows[50:], (-1.0, -1.5, -0.5, -0.0)):
        home.update(porch_sf=area)
    train_rows[60].update(id=2**62)
    train_rows[61].update(id=-5)
    score_rows[0].update(
        id=train_rows[70]["id"],
        ms_sub_class=150,
        neighborhood="only unsold",
        lot_frontage=None,
    )
    score_rows[1].update(dict.fromkeys(set(score_rows[1]) - {"id"}))
    score_rows[2].update(ms_sub_class=999, mo_sold=13, foundation="!only unsold")


def _add_feed_edge_cases(feed: list[dict]) -> None:
    noon = datetime(2024, 1, 31, 12)
    timestamps = (noon, noon, None, datetime(2024, 1, 30, 23, 59, 59))
    for feed_id, changed_at in enumerate(timestamps, 800001):
        feed.append(
            {
                **feed[0],
                "feed_id": feed_id,
                "id": 77,
                "changed_at": changed_at,
                "lot_area": math.nan,
            }
        )
    feed += [
        {**feed[1], "feed_id": feed_id, "id": 78, "changed_at": None}
        for feed_id in (800011, 800012)
    ]
    feed += feed[-3:]
