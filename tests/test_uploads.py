"""Compare upload parsing with a reference implementation built on the standard library's CSV reader."""

import csv
import io
import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from marginmill.operators.uploads import validate_uploads, read_uploads
from marginmill.schemas import CUSTOMERS, ORDER_LINES, WAREHOUSE_SOURCES, Kind
from marginmill.sources.extracts import read_table
from tests.datasets import EDGE_CASE_NAMES
from tests.support import make_df

SOURCES = {source.name: source.public for source in WAREHOUSE_SOURCES}
REJECT_REASONS = ("bad_number", "bad_date", "missing_value", "oversize")


def reference_parse_cell(field, text):
    """Parse a cell and return (value, reject reason). The reason is None for a valid cell."""
    text = text.strip(" ") or field.default
    if field.kind is Kind.DATE:
        try:
            day = date.fromisoformat(text or "")
        except ValueError:
            return None, "bad_date"
        return day, (
            None if day.isoformat() == text and 1900 <= day.year <= 2099 else "bad_date"
        )
    if not text:
        return None, "bad_number" if field.kind is Kind.QUANTITY else "missing_value"
    if field.kind in (Kind.ID, Kind.TEXT):
        value = text.upper() if field.kind is Kind.ID else text
        return value, "oversize" if len(value) > field.size else None
    if not re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", text) or not re.search("[0-9]", text):
        return None, "bad_number"
    number = Fraction(Decimal(text))
    if field.kind is Kind.AMOUNT:
        cents = round(number * 100)
        return Decimal(cents).scaleb(-2), (
            "oversize" if abs(cents) >= 10**field.size else None
        )
    if number.denominator != 1:
        return None, "bad_number"
    return int(number), None if -(2**31) <= number < 2**31 else "oversize"


def reference_parse_file(source_name, text):
    """Parse a file and return (verdict, valid records with their record numbers, dropped record count)."""
    if source_name not in SOURCES:
        return "unknown_source", None, None
    source = SOURCES[source_name]
    lines = [
        line
        for line in csv.reader(
            io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}"), "")
        )
        if line
    ]
    if not lines:
        return "empty", None, None
    header, *records = lines
    if not set(source.columns) <= set(header):
        return "missing_column", None, None
    valid_records, record_errors = [], []
    for record_number, record in enumerate(records, start=1):
        padded = record + [""] * len(header)
        values, cell_errors = zip(
            *[
                reference_parse_cell(field, padded[header.index(field.name)])
                for field in source.fields
            ]
        )
        if any(cell_errors):
            record_errors.append(
                min(filter(None, cell_errors), key=REJECT_REASONS.index)
            )
        else:
            valid_records.append((record_number, *values))
    if fatal_errors := set(record_errors) - {"missing_value"}:
        return min(fatal_errors, key=REJECT_REASONS.index), None, None
    if len({record[1] for record in valid_records}) < len(valid_records):
        return "duplicate_key", None, None
    return "ok", valid_records, len(record_errors)


def generate_upload_files():
    """Yield (source name, file text) for synthetic uploads, many of them deliberately malformed."""
    rng = random.Random(3)
    values_by_kind = {
        Kind.TEXT: (EDGE_CASE_NAMES[:-2], ("", "x" * 201)),
        Kind.DATE: (
            ("2024-02-29", " 1900-01-01"),
            ("", "2023-02-29", "20240101", "2100-01-01"),
        ),
        Kind.QUANTITY: (
            ("1", " -2 ", "+3.", "4.00"),
            ("", "1.5", "1e2", "2147483648", "."),
        ),
        Kind.AMOUNT: (
            ("1", ".5", "0.125", "-0.135", "7."),
            ("", "1,5", "-", "999.995", "9" * 45),
        ),
    }

    def generate_cell(kind):
        valid_values, edge_cases = values_by_kind.get(
            kind, ([f"id{rng.randrange(40)}"], ("", " ID1 ", "i" * 21))
        )
        return rng.choice(edge_cases if rng.random() < 0.04 else valid_values)

    for _ in range(300):
        source = rng.choice(list(SOURCES.values()))
        columns = [(field.name, field.kind) for field in source.fields] + [
            ("remark", Kind.TEXT)
        ]
        rng.shuffle(columns)
        columns = columns[rng.random() < 0.05 :] + [
            (source.key, Kind.TEXT)
        ] * rng.randrange(2)
        buffer = io.StringIO(newline="")
        line_ending = rng.choice(("\n", "\r\n"))
        quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        buffer.write(rng.choice(("", "\N{BYTE ORDER MARK}", line_ending)))
        writer.writerow([name for name, _ in columns])
        for _ in range(rng.randrange(7)):
            record = [generate_cell(kind) for _, kind in columns] + ["surplus"]
            writer.writerow(record[: len(record) - rng.choice((0, 1, 1, 1, 1, 2))])
            buffer.write(line_ending * rng.choice((0, 0, 2)))
        yield source.name, buffer.getvalue().removesuffix(rng.choice(("", line_ending)))
    header = "region_id,region_name,country\n"
    yield from [
        (None, header),
        ("Regions", header),
        ("regions", None),
        ("regions", ""),
        ("regions", "\r\n\n"),
    ]
    yield from [
        ("regions", header + ' \n""\n,,\n'),
        ("regions", header + 'r,n,c,"' + 'a""\n' * 20_000 + '"'),
    ]


@pytest.fixture(scope="module", params=["sample", "made up"])
def files(request, spark, sample_data):
    if request.param == "sample":
        return read_table(spark, str(sample_data / "sf0.1"), "upload_files")
    rows = [
        (file_id, *upload) for file_id, upload in enumerate(generate_upload_files())
    ]
    return make_df(spark, rows, "file_id bigint, source_name string, file_text string")


def test_validate_uploads_matches_reference(files):
    expected = {}
    for file in files.collect():
        verdict, valid_records, dropped_count = reference_parse_file(
            file.source_name, file.file_text
        )
        expected[file.file_id] = (
            verdict,
            None if valid_records is None else len(valid_records),
            dropped_count,
        )
    assert len({verdict for verdict, _, _ in expected.values()}) == 8
    assert sorted(map(tuple, validate_uploads(files).collect())) == sorted(
        (key, *rest) for key, rest in expected.items()
    )


@pytest.mark.parametrize(
    "source", [ORDER_LINES, CUSTOMERS], ids=lambda source: source.name
)
def test_read_uploads_returns_records_from_accepted_files(files, source):
    expected = [
        (file.file_id, *record)
        for file in files.collect()
        if file.source_name == source.name
        for record in reference_parse_file(file.source_name, file.file_text)[1] or ()
    ]
    assert expected
    assert sorted(map(tuple, read_uploads(files, source).collect())) == sorted(expected)
