"""Small input datasets for tests. All names and values are synthetic, and many rows are deliberately invalid."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from realyield import schemas

END_DATE = date(2024, 12, 20)

# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 59, 999999)

FUNDS = {
    "Alfa Pesos - Clase A": "Alfa",
    "Alfa Pesos - Clase B": "Alfa",
    "ALFA 100% (T+0)": "Alfa",
    "Beta Ahorro": "Beta",
    "ÑANDÚ Renta": "Ñandú",
    "Quieto": "quieto",
    "Quieto Dos": "Quieto",
    "Breve": "Breve",
    "Tardío": "Tardío",
    "Sosias": "Dólar Blue",
    "😀 Alegre": "😀",
    "Ｗ Ancho": "Ｗ",
    "Huérfano": None,
}
WALLETS = [*dict.fromkeys(FUNDS.values()), "ALFA", "Nadie"]
RULES = [
    ("Alfa", 5, ["clase b", "alfa"]),
    ("Beta", 2, ["beta", None, ""]),
    ("Signos", 3, ["100% (t+0)", ".*", "_"]),
    ("Ñandú", 4, ["ñandú"]),
    ("Mayúsculas", 1, ["ALFA"]),
    ("Corto", 6, ["😀", "ta", "ta"]),
    ("quieto", 7, ["quieto"]),
    ("Quieto", 8, ["quieto dos y más", "quieto"]),
    ("Sin fondo", 9, ["inexistente"]),
    ("Tampoco", 10, ["inexistente"]),
    ("Vacío", 11, []),
    ("Nulo", 12, None),
]
FX_TYPES = [
    "Blue",
    "Oficial",
    "Cripto",
    "Contado con liquidación",
    "Blue ",
    "BLUE",
    "Casa quieta",
]
BANKS = ["Banco Uno", "banco uno", "Banco Dos", "Ñ Caja", "Desconocido", "", None]

# Raw JSON literals, most of which are invalid for any numeric field.
EDGE_CASE_NUMBERS = (
    *(
        "null",
        '""',
        '"s/d"',
        '"1,5"',
        '" 7"',
        '"NaN"',
        '"12.345"',
        '"1.5e2"',
        "true",
        "[1]",
        '{"a":1}',
    ),
    *(
        "0",
        "-3.5",
        "0.0000004",
        "1e3",
        "1e30",
        "10.005",
        "0.12345",
        "99999999.995",
        "123456789012345678901234",
    ),
)
EDGE_CASE_TEXTS = (
    "null",
    "7",
    '{"a":1}',
    '""',
    json.dumps("x" * 201),
    json.dumps("é" * 20),
    json.dumps("😀" * 50),
)
EDGE_CASE_DATES = (
    "null",
    '"2024-02-30"',
    '"2024-1-5"',
    '"2024/12/01"',
    '"2024-12-01T00:00"',
    '"2024-12-01\\n"',
    "20241201",
)
EDGE_CASE_BODIES = (
    None,
    "",
    " ",
    "[]",
    "\n[ ]\n",
    "null",
    "{}",
    "<html>",
    '[{"a":1}',
    "[1] x",
    "[1],[2]",
    "['a']",
    '"[]"',
)


def write(output_dir: Path, tables: dict[str, list[tuple]], n_files: int = 1) -> None:
    """Write each input table round-robin across `n_files` files. Tables missing from `tables` are written empty."""
    for name, schema in schemas.INPUT_SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        if name == "fund_nav":
            records, schema = [
                {**row, "price_id": n} for n, row in enumerate(records)
            ], schemas.ARCHIVED_PRICES
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(n_files):
            table = pa.Table.from_pylist(
                records[part::n_files], to_arrow_schema(schema)
            )
            pq.write_table(table, table_dir / f"part-{part}.parquet")


def _to_decimal(value: float | None, scale: int) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.{scale}f}")


def _date_range(n_days: int, end_date: date = END_DATE) -> list[date]:
    return [end_date - timedelta(offset) for offset in reversed(range(n_days))]


class SampleDataGenerator(random.Random):
    """Generates random rows for each input table."""

    def sometimes(self, default, *edge_cases, share: float = 0.12):
        return self.choice(edge_cases) if self.random() < share else default

    def moment(self) -> datetime:
        days = self.choice([0, 1, 3, 11, 12, 14])
        seconds = self.choice([0, 0, 43200, 86399.999999])
        return datetime(2024, 12, 20) + timedelta(days, seconds)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def fund_nav(self) -> Iterator[tuple]:
        for fund, wallet in FUNDS.items():
            price = self.uniform(1, 900)
            growth = 0 if fund.startswith("Quieto") else self.uniform(0.0003, 0.002)
            for nav_date in {
                "Breve": _date_range(150)[:12],
                "Tardío": _date_range(125),
            }.get(fund, _date_range(150)):
                price *= 1 + growth * self.uniform(-0.5, 2.5)
                if nav_date.weekday() < 5 and self.random() > 0.08:
                    nav = _to_decimal(
                        self.sometimes(
                            price,
                            None,
                            0,
                            -1,
                            price * (10 if growth else 1),
                            share=0.03,
                        ),
                        6,
                    )
                    aum = _to_decimal(self.sometimes(self.uniform(1e6, 1e9), None), 2)
                    yield self.sometimes(
                        wallet, None, share=0.02
                    ), fund, nav_date, nav, aum, "corto"

    def fx_history(self) -> Iterator[tuple]:
        missing_dates = {date(2024, 9, 21), date(2024, 9, 22), date(2024, 11, 30)}
        for fx_type in FX_TYPES:
            price = self.uniform(800, 1200)
            for quote_date in _date_range(
                135 if fx_type == "Oficial" else 146, END_DATE + timedelta(1)
            ):
                price *= 1 if fx_type == "Casa quieta" else self.uniform(0.99, 1.012)
                if quote_date not in missing_dates and self.random() > 0.1:
                    bid, ask = (
                        self.sometimes(price + spread, None, 0, share=0.04)
                        for spread in (0, 20.01)
                    )
                    yield quote_date, fx_type, _to_decimal(bid, 2), _to_decimal(ask, 2)

    def fx_spot(self) -> Iterator[tuple]:
        for source_id in range(4, 12):
            for fx_type in self.sample([*FX_TYPES, "MEP", "CCL", "😀", "Ｗ"], 7):
                bid, ask = (
                    self.choice([0, 800, 801, 1492.81, 1512.3, 1234567.5])
                    for _ in range(2)
                )
                yield source_id, fx_type, DST_GAP_TIMESTAMP, _to_decimal(
                    bid, 2
                ), _to_decimal(ask, 2)

    def inflation(self) -> Iterator[tuple]:
        monthly_rates = {
            (7, 31): 4,
            (9, 15): 9,
            (9, 30): 3.5,
            (10, 15): -0.4,
            (10, 31): -100,
            (11, 30): 0,
        }
        for (month, day), pct in monthly_rates.items():
            yield date(2024, month, day), _to_decimal(pct, 2), *(
                self.choice([None, DST_GAP_TIMESTAMP]) for _ in range(2)
            )

    def deposit_rates(self) -> Iterator[tuple]:
        for rate_date in _date_range(130)[::-3]:
            for bank in self.choices(BANKS, k=self.randint(1, 9)):
                rates = (
                    self.sometimes(
                        self.randint(20, 50) / 100, None, 0, -0.1, 0.0001, 900
                    )
                    for _ in range(2)
                )
                yield bank, rate_date, *(_to_decimal(rate, 4) for rate in rates)

    def fields(self, feed: str, fetch_date: date) -> dict[str, tuple]:
        """Map each field of a record to a valid value and the edge-case JSON literals that may replace it."""

        def generate_numeric_field(low: float, high: float, scale: int = 3) -> tuple:
            return round(self.uniform(low, high), scale), EDGE_CASE_NUMBERS

        if feed == "funds":
            name = self.choice(
                [
                    *FUNDS,
                    "alfa pesos - clase a",
                    "Nandu Renta",
                    "Alfa y Beta",
                    "Nuevo Quieto",
                ]
            )
            price = generate_numeric_field(99, 100, 7)
            assets = generate_numeric_field(0, 1e9)
            return {
                "fondo": (name, EDGE_CASE_TEXTS),
                "vcp": price,
                "horizonte": ("corto", EDGE_CASE_TEXTS),
                "patrimonio": assets,
            }
        if feed == "fx_history":
            date_str = str(fetch_date - timedelta(self.randint(-1, 25)))
            return {
                "fecha": (date_str, EDGE_CASE_DATES),
                "compra": generate_numeric_field(900, 999),
                "venta": generate_numeric_field(950, 1050),
            }
        if feed == "fx_spot":
            name = self.choice(FX_TYPES)
            return {
                "nombre": (name, EDGE_CASE_TEXTS),
                "compra": generate_numeric_field(900, 999),
                "venta": generate_numeric_field(950, 1050),
            }
        if feed == "inflation":
            date_str = self.choice(
                [
                    "2024-08-31",
                    "2024-09-30",
                    "2024-11-30",
                    "2024-12-31",
                    str(fetch_date - timedelta(365)),
                ]
            )
            return {
                "fecha": (date_str, EDGE_CASE_DATES),
                "valor": (round(self.uniform(-1, 6), 3), EDGE_CASE_NUMBERS[:14]),
            }
        bank = self.choice(BANKS)
        return {
            "entidad": (bank, EDGE_CASE_TEXTS),
            "tnaClientes": generate_numeric_field(0, 1, 5),
            "tnaNoClientes": generate_numeric_field(0, 1),
        }

    def record(self, fields: dict[str, tuple]) -> str:
        if self.random() < 0.04:
            return self.choice(["null", "7", '"text"', "[]", "{}"])
        members = [
            f'"{self.sometimes(name, name.upper(), share=0.02)}": {self.sometimes(json.dumps(value), *edge_cases, share=0.1)}'
            for name, (value, edge_cases) in fields.items()
        ]
        self.shuffle(members)
        return "{" + ", ".join(members) + "}"

    def request_key(self, feed: str, fetch_date: date) -> str | None:
        nav_date = fetch_date - timedelta(self.randint(-1, 11))
        date_key = self.sometimes(
            f"{nav_date:%Y/%m/%d}", None, "latest", str(nav_date), "2024/13/01"
        )
        slug = self.choice(["blue", "contadoconliqui", "oficial"])
        return {
            "funds": date_key,
            "fx_history": self.sometimes(slug, None, "ágora DOS", "x" * 51, share=0.3),
        }.get(feed)

    def payloads(self) -> Iterator[tuple]:
        for payload_id in self.sample(range(-50, 1000), 420):
            feed = self.choice(
                [
                    "funds",
                    "funds",
                    "fx_history",
                    "fx_spot",
                    "inflation",
                    "deposits",
                    "news",
                ]
            )
            fetched_at = self.moment()
            key = self.request_key(feed, fetched_at.date())
            records = [
                self.record(self.fields(feed, fetched_at.date()))
                for _ in range(self.randint(1, 9))
            ]
            status = self.sometimes(200, None, 304, 400, 404, 503)
            source_id = self.randint(1, 6)
            body = self.sometimes(
                f"[{','.join(records)}]", *EDGE_CASE_BODIES, share=0.15
            )
            yield payload_id, source_id, feed, key, fetched_at, status, body

    def nav_arrivals(self) -> Iterator[tuple]:
        edge_case_navs = (None, math.nan, math.inf, 0.0, 1e-6, 9e-7, 1e12)
        for arrival_id in self.sample(range(2000), 700):
            fetched_at = self.moment()
            yield (
                arrival_id,
                fetched_at,
                self.sometimes("Alfa", None, "😀" * 50, "x" * 51),
                self.sometimes(self.choice([*FUNDS, "Nuevo"]), None, "x" * 201),
                self.sometimes(
                    fetched_at.date() - timedelta(self.randint(-1, 11)),
                    None,
                    date(2024, 10, 5),
                ),
                self.sometimes(
                    self.choice([100.0, 100.0000005, 100.25]), *edge_case_navs
                ),
                self.sometimes(
                    1000.005, None, math.nan, 0.0, 0.001, -1e18, -math.inf, -5.0
                ),
                self.sometimes("corto", None, "x" * 21),
            )

    def watchlists(self) -> Iterator[tuple]:
        for watchlist_id in range(40):
            yield (
                watchlist_id,
                self.choice(["nav", "rate", "RATE", None]),
                self.choice([None, -5, 0, 1, 7, 21, 90, 91, 2**31 - 1]),
                self.choice([*FX_TYPES, "blue", None]),
                self.sometimes(self.choices(WALLETS, k=self.randint(0, 8)), None),
            )

    def savings_plans(self) -> Iterator[tuple]:
        def generate_amount(high: float) -> float | None:
            valid_amount = round(self.uniform(0, high), 3)
            return self.sometimes(
                valid_amount, None, math.nan, math.inf, 0.0, 0.0, -1.0, 0.001, share=0.2
            )

        for plan_id in range(400):
            yield (
                plan_id,
                self.sometimes(self.randint(0, 45), None),
                self.choice(WALLETS),
                generate_amount(1e5),
                generate_amount(1e4),
                self.sometimes(self.randint(1, 60), None, 0, 1, 6, 60, 61, share=0.3),
                generate_amount(10 ** self.randint(4, 9)),
            )


def awkward(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate five months of market data with gaps, ties, near-identical names, duplicates and malformed values."""
    generator = SampleDataGenerator(seed)
    return {
        "wallet_rules": RULES,
        "payloads": generator.with_copies(list(generator.payloads())),
        "nav_arrivals": generator.with_copies(list(generator.nav_arrivals())),
        "fund_nav": list(generator.fund_nav()),
        "fx_history": list(generator.fx_history()),
        "fx_spot": list(generator.fx_spot()),
        "inflation": list(generator.inflation()),
        "deposit_rates": list(generator.deposit_rates()),
        "watchlists": list(generator.watchlists()),
        "savings_plans": list(generator.savings_plans()),
    }


def without_benchmarks() -> dict[str, list[tuple]]:
    """Generate a dataset with no inflation data, no blue or official dollar history and no payloads."""
    tables = awkward(2)
    non_benchmark_quotes = [
        row for row in tables["fx_history"] if row[1] not in ("Blue", "Oficial")
    ]
    return {
        **tables,
        "fx_history": non_benchmark_quotes,
        "inflation": [],
        "payloads": [],
    }


def two_days() -> dict[str, list[tuple]]:
    """Generate a two-day history with a single return per series and no inflation observation in that range."""
    tables = awkward(3)
    dates = _date_range(2)
    return {
        **tables,
        "fund_nav": [row for row in tables["fund_nav"] if row[2] in dates],
        "fx_history": [
            (quote_date, name, Decimal(1000), Decimal(1000 + quote_date.day))
            for quote_date in dates
            for name in FX_TYPES
        ],
    }


def repeated_keys() -> dict[str, list[tuple]]:
    """Generate a dataset whose stored tables have many duplicate keys with conflicting values."""
    tables, other_tables = awkward(4), awkward(5)
    return {
        **tables,
        **{name: tables[name] + other_tables[name][::3] for name in schemas.KEYS},
    }


# Maps each dataset name to a function that writes it to a directory.
DATASETS = {
    "awkward": lambda output_dir: write(output_dir, awkward()),
    "many_files": lambda output_dir: write(output_dir, awkward(13), n_files=6),
    "without_benchmarks": lambda output_dir: write(output_dir, without_benchmarks()),
    "two_days": lambda output_dir: write(output_dir, two_days()),
    "repeated_keys": lambda output_dir: write(output_dir, repeated_keys()),
    "empty": lambda output_dir: write(output_dir, {}),
}
