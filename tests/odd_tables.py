"""Generate small input tables in which nearly every value is an edge case.

All data is synthetic, including the malformed JSON and CSV. Keys and timestamps have deliberately
low cardinality, so that duplicates, ties and boundary values are common.
"""

import csv
import datetime as dt
import io
import json
import random
from decimal import Decimal

from lanebook.schemas import ORDER_FIELDS

MACHINES = ["M1", "M1", "M1", "007", "M1 ", "m1", "", "Ž9"]
NAMES = [
    "Tea",
    "Tea",
    "Tea",
    "tea",
    "Tēja",
    "Teas",
    "Soup: 0,5 l",
    'a "b" \\',
    "🌶 mix",
    "～",
    "",
    None,
]
NUMBERS = [
    "2.50",
    "2.5",
    "3",
    "2.675",
    "-2.675",
    " 4.10\t",
    "+.5",
    "7.",
    "0",
    "0.00",
    "0.004",
    "-0.9",
]
INVALID_NUMBERS = [
    "4,59",
    "1e2",
    "NaN",
    "free",
    ".",
    "",
    None,
    "99999999999",
    "9999999999.995",
    "٣",
]
VENDOR_STATUSES = ["已出货"] * 5 + [
    "已出货(1/2)",
    "出货失败(E1)\nagain",
    "未出货",
    " 已出货",
    "pending",
    "",
    None,
]
BOOK_STATUSES = (
    ["Goods Shipped"] * 9
    + ["Shipment failed"] * 6
    + ["Goods Shipped ", 'a,"b"\r\nc\r', "", None]
)
INVALID_TIMESTAMPS = [
    "2026-02-30 10:00:00",
    "2026-03-28",
    "2026-03-28T10:00:00",
    "2026-03-28 24:00:00",
    " ",
    "n/a",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "[]",
    '{"code": "H0000"} and more',
    "{'code': 1}",
]

# Two days before the DST transition in Riga, when clocks skip from 03:00 to 04:00.
START = dt.datetime(2026, 3, 27)
REFRESHES = [1, 2, 3, 5, 6, 7, 9, 10]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _TableGenerator(random.Random(seed))
    return {
        "order_book": generator.book(),
        "order_feed": generator.feed(400, generator.order),
        "raw_store": generator.store(),
        "order_pages": generator.pages(generator.order),
        "stock_feed": generator.feed(500, generator.stock_entry),
        "stock_pages": generator.pages(
            lambda: generator.stock_entry() | {"kcrl": generator.number()}
        ),
        "store_files": generator.store_files(),
        "export_lines": generator.export_lines(),
        "machine_locations": [
            {"machine_code": code, "location": location}
            for code, location in [
                ("M1", "North"),
                ("007", ""),
                ("Ž9", "North"),
                ("unused", "South"),
            ]
        ],
        "product_aliases": [
            {"product_name": name, "short_name": alias}
            for name, alias in [("Tea", "T"), ("Tēja", "T"), ("tea", "")]
        ],
    }


class _TableGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def moment(self, first_day: int, last_day: int) -> dt.datetime:
        seconds = self.pick([0, 12600, 12720, 12841, 43200, 43260, 86399])
        return START + dt.timedelta(
            days=self.chance.randint(first_day, last_day), seconds=seconds
        )

    def number(self) -> str | None:
        return self.pick(NUMBERS + INVALID_NUMBERS)

    def time_text(self, last_day: int) -> str | None:
        ts = self.moment(-2, last_day)
        unpadded = f"{ts.year}-{ts.month}-{ts.day} {ts.hour}:{ts.minute}:{ts.second}"
        return self.pick(
            [str(ts)] * 6
            + [
                f"{ts}.0",
                unpadded,
                f"{unpadded}.0",
                self.pick(INVALID_TIMESTAMPS),
                "",
                None,
            ]
        )

    def fetched_at(self, batch_seq: int) -> dt.datetime:
        offset = dt.timedelta(
            days=batch_seq, seconds=self.pick([32400, 32400, 32700, 32701, 79200])
        )
        return (START + offset).replace(tzinfo=dt.UTC)

    def book(self) -> list[dict]:
        rows = []
        for _ in range(1200):
            paid_at = self.moment(*self.pick([(-50, 10), (0, 10), (0, 10), (4, 4)]))
            paid_at += dt.timedelta(microseconds=self.pick([0, 0, 0, 400_000]))
            row = {
                "order_number": self.pick(
                    ["", "same", str(self.chance.randrange(900))]
                ),
                "payment_time": self.pick([paid_at] * 15 + [None]),
                "order_date": self.pick([paid_at.date()] * 15 + [None]),
                "hour": self.pick([paid_at.hour] * 12 + [None, 24, -1]),
                "weekday": self.pick([paid_at.strftime("%A"), "Someday", None]),
                "machine_code": self.pick(MACHINES),
                "location": self.pick(["", "", " East ", "Ēka"]),
                "product_name": self.pick(NAMES),
                "product_number": self.pick(["", "000"] * 80 + ["7", "007", "70"]),
                "cargo_lane": self.pick(["7", "007", "1234", ""]),
                "price_eur": self.pick(
                    [
                        *map(
                            Decimal, ["2.50", "2.50", "3", "0", "-1", "9999999999.99"]
                        ),
                        None,
                    ]
                ),
                "quantity": self.pick([1] * 8 + [0, 3, -1, None]),
                "shipping_status": self.pick(BOOK_STATUSES),
                "source_file": self.pick(["api", "#1.csv"]),
            }
            rows += [row] * self.pick([1] * 9 + [3])
        return [
            *rows,
            rows[0]
            | {
                "machine_code": "idle",
                "location": "",
                "shipping_status": "Shipment failed",
            },
        ]

    def order(self, last_day: int = 11) -> dict:
        product_name = self.pick(NAMES)
        return {
            "uuid": self.pick(
                [f"u{self.chance.randrange(150)}"] * 6 + ["", None, " u1"]
            ),
            "ddbh": self.pick([f"n{self.chance.randrange(600)}"] * 3 + ["", None]),
            "zfsj": self.time_text(last_day),
            "cjsj": self.time_text(last_day),
            "jqbh": self.pick([*MACHINES, None]),
            "extend2": product_name
            and product_name
            + self.pick([":7", " :\u300012 ", ":", ":1234", "", "\n:ā"]),
            "extend5": self.pick(["17", "\t17 ", "12345", " ", "", None]),
            **{field: self.number() for field in ("spzj", "zfje", "ddzj", "spsl")},
            "showchzt": self.pick(VENDOR_STATUSES),
        }

    def stock_entry(self) -> dict:
        return {
            "jqbh": self.pick([*MACHINES, None]),
            "spbh": self.pick(["1", "01", "2", "", None]),
            "spmc": self.pick(NAMES),
            "kcsl": self.pick(
                [0, 0, 0, 1, 5, 6, 30, -1, None, 2_147_483_647, -2_147_483_648]
            ),
            "kcrl": self.pick([20, 20, 20, 0, -4, None, 2_147_483_647]),
            "dwmc": self.pick(["Depot", "\u3000Gate B ", " ", "", None]),
        }

    def feed(self, num_rows: int, make_row) -> list[dict]:
        """Generate feed rows. Arrival IDs are independent of batch order, since no ordering is guaranteed."""
        batch_seqs = self.chance.choices(REFRESHES, k=num_rows)
        return [
            {
                "arrival_id": 7 * index - 50,
                "batch_seq": batch_seq,
                "fetched_at": self.fetched_at(batch_seq),
            }
            | make_row()
            for index, batch_seq in enumerate(batch_seqs)
        ]

    def store(self) -> list[dict]:
        orders = {
            order["uuid"] or order["ddbh"] or "": order
            for order in (self.order(3) for _ in range(90))
        }
        return [
            {"order_key": key, "fetched_through": START.date()} | order
            for key, order in orders.items()
        ]

    def json_text(self, document: dict) -> str:
        text = json.dumps(
            document, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )
        for number in ("2.50", "0.00", "-2.675", "1e2", "17"):
            text = text.replace(f': "{number}"', f": {number}")
        return self.pick([text] * 8 + [text[:-1], text[: len(text) // 2]])

    def pages(self, make_entry) -> list[dict]:
        def make_entries():
            entries = [self.pick([make_entry()] * 12 + [None, {}, 5]) for _ in range(8)]
            return self.pick([entries] * 6 + [[], None])

        def make_page() -> dict:
            payload = {
                "total": self.pick([3, 9, 40, 3001, None]),
                "list": make_entries(),
                "data": make_entries(),
            }
            envelope = {
                "code": self.pick(["H0000"] * 4 + [200, None, "S9999"]),
                "data": self.pick(
                    [payload] * 8 + [None, "none", payload | {"data": {"uuid": "u1"}}]
                ),
            }
            return {
                "request_id": self.chance.randrange(25),
                "window_start": self.moment(0, 2).date(),
                "window_end": self.moment(3, 5).date(),
                "page_no": self.chance.randint(1, 3),
                "body": self.pick(
                    [self.json_text(envelope)] * 5 + [self.pick(MALFORMED_BODIES)]
                ),
            }

        return [
            row | {"page_id": row["arrival_id"]} for row in self.feed(70, make_page)
        ]

    def store_files(self) -> list[dict]:
        def make_document() -> str:
            keys = self.chance.sample(["", "a", "A", "b", "again", "c", "d", "é"], 4)
            orders = {
                key: self.pick([self.order()] * 6 + [None, dict.fromkeys(ORDER_FIELDS)])
                for key in keys
            }
            fetched_through = self.pick(
                ["2026-04-01", "2026-04-02", "2026-02-30", "2026-4-3", None]
            )
            return self.json_text(
                {"orders": orders, "fetched_through": fetched_through}
            ).replace('"again":', '"b":')

        bodies = (
            [make_document() for _ in range(14)]
            + MALFORMED_BODIES[1:]
            + ["{}", '{"orders": [1]}']
        )
        return [
            {"file_name": f"{self.pick('aZē')}{index}.json", "body": body}
            for index, body in enumerate(bodies)
        ]

    def export_line(self, first_day: int) -> str:
        order_number = self.pick(
            [str(self.chance.randrange(70)), f"n{self.chance.randrange(600)}", None]
        )
        machine = self.pick(MACHINES)
        price = self.number()
        paid_at = self.pick(
            [str(self.moment(first_day, first_day + 3))] * 8
            + [*INVALID_TIMESTAMPS, "2026-3-28 10:00:00"]
        )
        fields = [
            self.pick(["1"] * 6 + ["2", None]),
            "Shop",
            machine,
            self.pick([machine, "x"]),
            order_number,
            "07",
            " 17",
        ]
        fields += [self.pick(NAMES), price, self.number(), self.number(), paid_at]
        fields += [
            self.pick(["Goods Shipped"] * 3 + ["Shipment failed", None]),
            None,
            None,
        ]
        fields += [
            self.pick([None, None, 'see "x", \\', '"', " "]),
            None,
            order_number,
            self.pick([order_number, "y"]),
        ]
        fields += [price, paid_at, self.number()]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        line = buffer.getvalue()
        return self.pick(
            [line] * 12
            + [
                "",
                "Total,3",
                f"{line},",
                f'{line},"open',
                line.replace(",Shop,", ',Sh"op,'),
            ]
        )

    def export_lines(self) -> list[dict]:
        file_names = [
            "Order+Details.csv",
            "Order+Details (10).csv",
            "Order+Details [ē] 5%*.csv",
            "Order+Details-a@b.csv",
        ]
        file_names.insert(1, "Order+Details 订单明细导出文件二零二六年五月里加门店.csv")
        file_names += [
            "Order+Details{x}:=.csv",
            "order+details.csv",
            "Order+Details.csv.tmp",
        ]
        return [
            {
                "source_file": file_name,
                "line_no": line_no,
                "line_text": self.export_line(index * index),
            }
            for index, file_name in enumerate(file_names)
            for line_no in self.chance.sample(range(1, 60), 45)
        ]
